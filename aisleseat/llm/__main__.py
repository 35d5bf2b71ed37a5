"""Run one corpus query from the command line, and write its result as Parquet."""

import argparse

from aisleseat.llm import queries
from aisleseat.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.page_texts,
        queries.predicted_languages,
        queries.quality_scores,
        queries.exact_copy_groups,
        queries.texts_without_repeats,
        queries.simhash_groups,
        queries.embedding_groups,
        queries.source_mix_quotas,
        queries.packed_pieces,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m aisleseat.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="the folder that holds the tables, each as <name>.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder for the result; it must not exist yet"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.query](build_session(args.query), args.data_dir)
    result.write.parquet(args.output_dir, mode="errorifexists")


if __name__ == "__main__":
    main()
