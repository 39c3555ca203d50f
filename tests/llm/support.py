"""Builders for small test corpora, and reference implementations of logic shared by several operators."""

import random
import re
from collections.abc import Iterable

from hypothesis import strategies
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.llm.tables import SCHEMAS
from siftmill.runtime import create_local_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key size node group root kept score ids lines dropped n_lines n_tokens toxicity quality document label "
    "known lane order point digest host path rule verdict carried head perplexity _salt _salts _word _bits a.b"
).split()

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ÉCOLE École İstanbul ΟΔΟΣ straße 漢字、仮名 🙂🙂 e\u0301 a\u00a0b c\u2028d\x85e \x1c \x00",
    "It's <|endoftext|> they'll<|startoftext|>x <|ENDOFTEXT|>  'S\n\n\n  end.  ",
    "x" * 20_000,
]

TEXT_FRAGMENTS = [
    *"ab1.,!'<|\n\t\r ",
    "  ",
    "'s",
    "'ll",
    "the",
    "É",
    "\u0301",
    "\u00a0",
    "\u3000",
    "\x85",
    "€",
    "🙂",
    "Σ",
]
tricky_texts = strategies.lists(
    strategies.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=30
).map("".join)


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate synthetic sentences whose word frequencies follow a Zipf distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne pu ra so ti ve du".split()
    ranks = rng.choices(
        range(vocabulary), [1 / rank for rank in range(1, vocabulary + 1)], k=n_words
    )
    words = ("".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks)
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def table(spark, name: str, records: list[dict]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_local_df(spark, records, SCHEMAS[name]).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, pairs: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return table(
        spark, "documents", [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Return (id, text) pairs for ``texts`` and the edge cases, plus a duplicate row, a duplicate id and a null id."""
    pairs = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *pairs,
        pairs[0],
        (1, generate_text(901, 60)),
        (None, generate_text(902, 60)),
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def connected_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
