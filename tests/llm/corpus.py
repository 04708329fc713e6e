"""Small synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic edge cases: null, empty, whitespace-only, NUL bytes, non-ASCII and highly repetitive text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\0" * 70,
    "\0" * 61,
    "é 😀 " * 30,
    "ab " * 150,
    "x",
]


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, alphabet: str = "abcdeé") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


def make_overlapping_corpus(seed: int, size: int = 90) -> list[tuple[int, str | None]]:
    """Generate exact, near and partial duplicates with random positive and negative IDs."""
    rng = random.Random(seed)
    word_lists = [random_words(rng, 80)]
    boilerplate = random_words(rng, 25)
    for _ in range(size):
        source = list(rng.choice(word_lists))
        start = rng.randrange(len(source))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
            source[rng.randrange(len(source))] = random_words(rng, 1, "XYz")[0]
        excerpt = (
            random_words(rng, rng.randint(0, 9))
            + source[start : start + rng.randint(8, 30)]
        )
        variants = [
            source,
            source,
            excerpt,
            excerpt * 2,
            excerpt + boilerplate + random_words(rng, 4),
            source[:3],
        ]
        word_lists.append(
            rng.choice([*variants, random_words(rng, rng.randint(1, 120))])
        )
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-200, 200), len(texts)), texts))


def positions_to_spans(positions: set[int]) -> list[dict[str, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def find_repeated_positions(
    sequences: dict, length: int, within: bool
) -> dict[int, set[int]]:
    first_seen, repeated = {}, {}
    for doc_id, items in sorted(sequences.items()):
        repeated[doc_id] = set()
        for start in range(len(items) - length + 1):
            occurrence = (doc_id, start if within else 0)
            if (
                first_seen.setdefault(tuple(items[start : start + length]), occurrence)
                < occurrence
            ):
                repeated[doc_id].update(range(start, start + length))
    return repeated


def count_repeated_words(text: str | None) -> int:
    words = words_of(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    return len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )


def shingle_sets(docs: list[tuple], length: int) -> dict[int, set[tuple]]:
    shingles = {}
    for doc_id, text in docs:
        words = words_of((text or "").translate(_LOWER))
        starts = range(max(len(words) - length + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + length]) for start in starts}
    return shingles


def find_jaccard_pairs(
    docs: list[tuple], length: int, threshold: str
) -> dict[frozenset, float]:
    return {
        frozenset((left_id, right_id)): len(left & right) / len(left | right)
        for (left_id, left), (right_id, right) in combinations(
            shingle_sets(docs, length).items(), 2
        )
        if left and len(left & right) >= Fraction(threshold) * len(left | right)
    }


def find_jaccard_clusters(
    docs: list[tuple], length: int, threshold: str
) -> list[tuple[int, int, int]]:
    shingles = shingle_sets(docs, length)
    roots = {doc_id: doc_id for doc_id in shingles}
    for left_id, left in shingles.items():
        for right_id, right in shingles.items():
            is_match = left and len(left & right) >= Fraction(threshold) * len(
                left | right
            )
            if is_match and roots[left_id] != roots[right_id]:
                low, high = sorted((roots[left_id], roots[right_id]))
                roots = {
                    doc_id: low if root == high else root
                    for doc_id, root in roots.items()
                }
    return sorted((doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles)


def by_id(result: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by `key`, asserting that the key is unique."""
    rows = result.toArrow().to_pylist()
    rows_by_key = {row.pop(key): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
