"""Language identification by rank-order profiles of n-grams (Cavnar and Trenkle, 1994).

A profile lists the commonest n-grams of one to three characters, taken from lower-cased words with
a gap at either end. A text's distance from a language is the sum of how far each of the text's
leading n-grams is out of place in the language's profile.

Profiles are counted over all labelled texts. Identifying is a single pass without a shuffle.
Filtering first takes one more pass over the labelled texts, to learn how well a text should fit.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, xxhash64

from aisleseat.llm.batches import SEGMENT_BYTES, map_texts, split_batches
from aisleseat.llm.columns import text_bytes
from aisleseat.operators.ordering import top_rows

UNDETERMINED = "und"
# Bounds what is collected and broadcast: the number of languages times the size of a profile.
MAX_PROFILE_ENTRIES = 2_000_000

_SEPARATOR_CODE = ord(" ")
_CODE_BITS = 21
# Unicode has no letters beyond its first four planes.
_LETTER_TABLE_SIZE = 0x40000
_COUNT_BATCH_BYTES = 2**22
_RANKING_PARTITIONS = 256
# Each labelled text is measured at one of these lengths, so that short texts have their like.
_EXCERPT_BYTES = (8, 16, 32, 64, 128, 256, 512, None)
# The usual fit is the one that all but one in so many labelled texts reach.
_OUTLIER_ODDS = 10


def learn_profiles(
    docs: DataFrame,
    language_size: int = 2000,
    document_size: int = 400,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Rank the ``language_size`` commonest n-grams of each language; ties go to the shorter.

    Rows without a language or without letters add nothing, and repeated rows count each time.
    """
    letters = _build_letter_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches, "text", _COUNT_BATCH_BYTES):
            for lang in rows["lang"].unique():
                texts = rows["text"].filter(pc.equal(rows["lang"], lang)).to_pylist()
                grams, counts = _count_ngrams(b" ".join(texts), letters)
                columns = {
                    "lang": pa.repeat(lang, len(grams)),
                    "gram": grams,
                    "count": counts,
                }
                yield pa.record_batch(columns)

    labelled = docs.where(col(lang_col).isNotNull()).select(
        col(lang_col).cast("string").alias("lang"), text_bytes(text_col).alias("text")
    )
    counted = labelled.mapInArrow(count, "lang string, gram bigint, count bigint")
    totals = counted.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    # Ranked in parts first, so that no task gets all n-grams of a language with many letters.
    leading = totals.withColumn("part", pmod(xxhash64("gram"), _RANKING_PARTITIONS))
    for within in (["lang", "part"], ["lang"]):
        leading = top_rows(leading, language_size, [desc("count"), "gram"], within)
    entries = leading.orderBy("gram", "lang").limit(MAX_PROFILE_ENTRIES + 1).toArrow()
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"{lang_col} has too many values for profiles of {language_size} n-grams"
        )
    return LanguageProfiles(entries, language_size, document_size, letters, labelled)


class LanguageProfiles:
    """The ranked n-grams of each language, stored by n-gram. Made by ``learn_profiles``."""

    def __init__(
        self,
        entries: pa.Table,
        penalty: int,
        document_size: int,
        letters: np.ndarray,
        labelled: DataFrame,
    ):
        self.languages: list[str] = sorted(entries["lang"].unique().to_pylist())
        names = pa.array(self.languages, pa.string())
        self._owners = pc.index_in(entries["lang"], names).to_numpy()
        self._grams = entries["gram"].to_numpy()
        self._ranks = entries["rank"].to_numpy() - 1
        self._penalty = penalty
        self._document_size = document_size
        self._letters = letters
        self._labelled = labelled

    def __getstate__(self) -> dict:
        """Tasks get the profiles without the table that they were learned from."""
        return {
            name: value for name, value in vars(self).items() if name != "_labelled"
        }

    def identify(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Per row, repeated ones too: its id, ``lang_pred``, and two measures from 0 to 1.

        ``fit`` is how close the nearest profile is, and ``score`` its lead over the second nearest.
        Ties go to the first language by name. A text that is null or has no letter is ``und``, with
        both measures 0, and so is every text if no language was learned.
        """
        guess = map_texts(
            text_col, self.guess, "lang_pred string, score double, fit double"
        )
        guessed = docs.select(col(id_col).alias("id"), guess.alias("guess"))
        return guessed.select(col("id").alias(id_col), "guess.*")

    def keep_recognised(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_fit: float = 0.1,
        text_col: str = "text",
        min_share: float = 0.6,
    ) -> DataFrame:
        """The rows, with all their columns, that are in one of ``languages``: by default any.

        Texts without letters go, and so do those that fit no profile, such as junk or an unknown
        language. A text must reach ``min_fit``, and ``min_share`` of the fit that is usual for
        labelled texts of its language and length. A language with fewer than nine of those has no
        usual fit, and only ``min_fit`` holds, which turns away little but unknown scripts. If no
        language was learned or asked for, there is nothing to fit, and all with letters stay.
        """
        if not self.languages and languages is None:
            return docs.where(col(text_col).rlike(r"\p{L}"))
        wanted = set(self.languages if languages is None else languages)
        usual = self._usual_fits()

        def recognised(text: bytes) -> bool:
            lang, _, fit, length = self._measure(text)
            expected = usual.get((lang, length)) or usual.get((lang, None), 0.0)
            return (
                lang in wanted and fit > 0 and fit >= max(min_fit, min_share * expected)
            )

        return docs.where(map_texts(text_col, recognised, "boolean"))

    def guess(self, text: bytes) -> tuple[str, float, float]:
        """The language, the score and the fit of one text in UTF-8."""
        return self._measure(text)[:3]

    def _usual_fits(self) -> dict[tuple[str, int | None], float]:
        """The usual fit by nearest language and class of length. ``None`` is for any length."""

        def measure(text: bytes) -> tuple[str, int, int]:
            size = _EXCERPT_BYTES[zlib.crc32(text) % len(_EXCERPT_BYTES)]
            lang, _, fit, length = self._measure(text[:size])
            return lang, length, int(100 * fit)

        measured = map_texts("text", measure, "lang string, length int, percent int")
        fits = self._labelled.select(measured.alias("measured")).select("measured.*")
        tallies = defaultdict(Counter)
        # At most 101 rows for each language and class of length, however many texts there are.
        for lang, length, percent, count in (
            fits.groupBy(*fits.columns).count().collect()
        ):
            tallies[lang, length][percent] += count
            tallies[lang, None][percent] += count
        return {
            group: _outlier_threshold_percent(tally) / 100
            for group, tally in tallies.items()
        }

    def _measure(self, text: bytes) -> tuple[str, float, float, int]:
        """The guess, and a class of length that rises as the number of compared n-grams doubles."""
        grams, counts = _count_ngrams(text, self._letters)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0, 0.0, 0
        leading = grams[np.argsort(-counts, kind="stable")[: self._document_size]]
        distances = self._distances(leading) / (self._penalty * len(leading))
        nearest, second = np.sort(np.append(distances, 1.0))[:2].tolist()
        score = 1 - nearest / second if second else 0.0
        return (
            self.languages[distances.argmin()],
            score,
            1 - nearest,
            len(leading).bit_length(),
        )

    def _distances(self, leading: np.ndarray) -> np.ndarray:
        """Every n-gram costs the full penalty, less what it saves where a profile has it."""
        stops = np.searchsorted(self._grams, leading, "right")
        sizes = stops - np.searchsorted(self._grams, leading, "left")
        found = np.arange(sizes.sum()) + np.repeat(stops - np.cumsum(sizes), sizes)
        out_of_place = np.abs(
            self._ranks[found] - np.repeat(np.arange(len(leading)), sizes)
        )
        saved = np.maximum(self._penalty - out_of_place, 0)
        savings = np.bincount(self._owners[found], saved, len(self.languages))
        return self._penalty * len(leading) - savings


def _outlier_threshold_percent(tally: Counter[int]) -> int:
    """What a further text reaches unless it is an outlier, or 0 if there are too few to tell."""
    rank = (tally.total() + 1) // _OUTLIER_ODDS
    return int(
        np.searchsorted(np.cumsum([tally[percent] for percent in range(101)]), rank)
    )


def _build_letter_table() -> np.ndarray:
    """For each code point, that of its lower case if it is a letter, and else the gap."""
    characters = map(chr, range(_LETTER_TABLE_SIZE))
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else _SEPARATOR_CODE for c in characters],
        np.int32,
    )


def _count_ngrams(text: bytes, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text, each packed into an integer, and their counts."""
    padded = f" {text.decode(errors='replace')} "
    tallies = []
    for start in range(0, len(padded), SEGMENT_BYTES):
        stretch = padded[start : start + SEGMENT_BYTES + 2].encode("utf-32-le")
        ones = letters.take(np.frombuffer(stretch, np.uint32), mode="clip").astype(
            np.int64
        )
        twos = ones[:-1] << _CODE_BITS | ones[1:]
        threes = twos[:-1] << _CODE_BITS | ones[2:]
        letter = ones != _SEPARATOR_CODE
        in_words = [
            (ones, letter),
            (twos, letter[:-1] | letter[1:]),
            (threes, letter[1:-1]),
        ]
        found = [
            grams[:SEGMENT_BYTES][inside[:SEGMENT_BYTES]] for grams, inside in in_words
        ]
        tallies.append(np.unique(np.concatenate(found), return_counts=True))
    if len(tallies) == 1:
        return tallies[0]
    listed, counts = map(np.concatenate, zip(*tallies))
    grams, places = np.unique(listed, return_inverse=True)
    return grams, np.bincount(places, counts).astype(np.int64)
