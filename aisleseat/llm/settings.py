"""Shared settings for the corpus queries and the corpus pipeline."""

from __future__ import annotations

import os

from aisleseat.llm.embedding_dedup import EmbeddingDedup
from aisleseat.llm.exact_dedup import ExactDedup
from aisleseat.llm.line_dedup import LineDedup
from aisleseat.llm.mixing import SourceMix, cycled_weights
from aisleseat.llm.packing import Packing
from aisleseat.llm.simhash import SimHashDedup
from aisleseat.llm.url_filter import ALLOW, BLOCK

LINE_DEDUP = LineDedup(window=2, min_lines=2)
EXACT_DEDUP = ExactDedup(keep="largest", fold_case=True)
SIMHASH_DEDUP = SimHashDedup(shingle_words=3, max_distance=2)
EMBEDDING_DEDUP = EmbeddingDedup(min_cosine=0.98, label_col="label")
SOURCE_MIX = SourceMix(cycled_weights([5, 2, 1]), total_share=1.0, max_rate=3.0)

# Each rule is (verdict, host, path prefix).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

MIN_QUALITY = 0.3

TOKENIZER_FILE = "word_bpe_49k.json"


def build_packing(tokenizer_dir: str | None = None) -> Packing:
    """Build a ``Packing`` with the tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Packing(os.path.join(resolved_dir, TOKENIZER_FILE), end_id=2, window=4096)
