"""Test data builders and reference implementations for corpus tests. All texts, addresses and numbers are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_row",
    "row",
    "node",
    "size",
    "score",
    "kept",
    "rank",
    "label",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "ÉCOLE école\u00a0x",
    "日本語 😀 text",
    "a" * 30_000,
    "long text " * 5_000,
]


def reference_split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def random_text(seed, num_words, vocab_size=5_000, prefix="w"):
    rng = random.Random(seed)
    return " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark, texts, num_partitions=2):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
