"""Small test corpora and pure-Python reference implementations of the operators."""

import os
import random
import re
import struct
from collections import defaultdict
from functools import cache

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starsift.sources.tables import create_local_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    _bucket _key count draw fingerprint first group key label length name number place row score
    segment sequence_id shard size start term tokens unwanted value words""".split()


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic sentences that differ for each seed."""
    rng = random.Random(seed)
    syllables = "an ba co de el fi go hu in jo ka le mi no or pa re si tu ve".split()

    def generate_sentence(length: int) -> str:
        words = (
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        )
        return " ".join(words).capitalize() + rng.choice([". ", ". ", ", ", ".\n"])

    return "".join(
        generate_sentence(min(11, num_words - i)) for i in range(0, num_words, 11)
    ).strip()


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (4, "one"),
    (5, "Tied text of a few Words"),
    (6, "Tied text of a few Words"),
    (7, prose(7, 40)),
    (7, prose(7, 40)),
    (None, prose(8, 30)),
    (-9, "ÉCOLE \x00 naïve\xa0中文 😀  x\u2028y <|endoftext|>  <|endoftext|> \uffff z"),
    (2**62, prose(10, 30_000)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each missing conflicting name and split into three partitions."""
    dummy_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(dummy_columns).repartition(3)


def documents(spark, rows) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(name: str, text: str | None) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def extract_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(
        pattern, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def reference_simhash(text: str | None) -> int:
    words = extract_words(text, r"[^\x20\x09-\x0D]+")
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def reference_contamination_report(rows, items) -> list[tuple]:
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text, pattern)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    report = []
    for doc_id, text in rows:
        words = extract_words(text, pattern)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids)),
                is_contaminated,
            )
        )
    return report
