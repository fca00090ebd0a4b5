"""Small corpora for the tests. All texts, the junk and the insults among them, are made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.sources.scratch import materialize
from tests.inputs import create_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to vu we la no ki mu".split(),
    "bb": "sch ung ber ein zu ach keit en ge lich tz ä pf or".split(),
    "cc": "eau oi que é ment tre ç eux ai elle on è ier ou".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !?",
    "Two WORDS",
    "it's  they'll 'tis don't''s 'S\n\n\n a   b  c 　",
    "a<|endoftext|>  <|endoftext|><|endoftext|>'s <|endof",
    "text|> nul\x00byte \x1c\x85 ﻿�",
    "İstanbul ǅ ß ﬁ Ⅷ ½ ٣ é ▁mark▁ end",
    "日本語のテキスト。 Привет, мир! नमस्ते \U0001f37a\U0001f468‍\U0001f469",
    "z" * 3000 + " " * 700 + "é" * 400,
]


def prose(seed: int, words: int = 120, language: str = "aa") -> str:
    """Generate random text in a synthetic language, with punctuation and line breaks."""
    rng = random.Random(f"{seed} {language}")
    tokens, sentence_length = [], 0
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0]
        tokens.append((word if sentence_length else word.capitalize()) + separator)
        sentence_length = 0 if "." in separator else sentence_length + 1
    return "".join(tokens).rstrip(" ,.\n") + "."


def make_low_quality_text(seed: int, defect_type: int) -> str:
    """Generate text with one of five quality defects, selected by ``defect_type``."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:8] for _ in range(15)),
        "\n".join([" ".join(words[:10])] * 12),
    ][defect_type]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return stored(spark, enumerate(texts), "doc_id long, text string")


def stored(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Materialize ``rows`` as two files, so that operators are tested across multiple partitions."""
    return materialize(create_df(spark, rows, schema).repartition(2))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need quoting or collide with the operators' output and intermediate columns."""
    column_names = "computed original row salt node score Fingerprint place leads text_hash ids length count a.b".split()
    return df.select("*", *(lit("clash").alias(name) for name in column_names))


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by brute force, mapping each node to the smallest node in its component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
