"""Sample filler text for synthetic examples, so a span model can be trained without labelled documents."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.frames import SMALL_BATCHES, sanitize_text
from tickloom.scratch import materialize
from tickloom.session import temporary_settings

# Common words in English prose and source code. Also the fallback when the corpus provides no words.
_COMMON_WORDS = """
about account after all also and application are available before between but can change client config connection
content controller could create data default each error example factory file find first for from get group handler
has have here how index information into item just know last library like list make manager many message model more
most name new not now number only option other our out over page people please project provider read release report
request response result see server service set should some state string such system test than that the their then
there these they this through time update use user value version view was were what when which while will with work
would year you your
""".split()
_PASSAGE_LENGTH = 160


def sample_passages(
    docs: DataFrame, text_column: str = "text", count: int = 2_000
) -> list[str]:
    """Sample up to `count` short passages, one per text, choosing texts and offsets by hash. Skip null and empty texts."""
    text = sanitize_text(text_column)
    text_hash = F.xxhash64(text_column)
    # Downsample first so the total rows returned by all tasks stay near `count`, regardless of the number of tasks.
    sampled = docs.filter(
        (F.col(text_column) != "")
        & (F.pmod(text_hash, F.lit(docs.count() + 1)) < 2 * count)
    )
    start = (
        F.pmod(
            F.shiftright(text_hash, 32),
            F.greatest(F.length(text) - _PASSAGE_LENGTH, F.lit(1)),
        ).cast("int")
        + 1
    )
    passages = sampled.select(
        F.substring(text, start, _PASSAGE_LENGTH).alias("passage")
    ).distinct()
    with temporary_settings(docs.sparkSession, SMALL_BATCHES):
        return [
            row.passage
            for row in passages.orderBy(F.xxhash64("passage"), "passage")
            .limit(count)
            .collect()
        ]


class FillerTextSampler:
    """Sample words and phrases about equally from `passages` and from a list of common words."""

    def __init__(self, passages: Sequence[str] = ()) -> None:
        # Drop the first and last word of each passage, since they may be truncated.
        self.passages = [
            words for passage in passages if (words := passage.split(" ")[1:-1])
        ]
        self.words = [
            word
            for words in self.passages
            for word in words
            if re.fullmatch("[a-z]{3,12}", word)
        ]

    def word(self, rng: random.Random) -> str:
        """Return a random word of three or more lowercase ASCII letters."""
        return rng.choice(
            self.words if self.words and rng.random() < 0.5 else _COMMON_WORDS
        )

    def phrase(self, rng: random.Random) -> str:
        """Return a random phrase of up to eight words, each followed by a space."""
        num_words = rng.choice([0, 2, 4, 6, 8])
        if self.passages and rng.random() < 0.6:
            words = rng.choice(self.passages)
            words = words[rng.randrange(len(words)) :][:num_words]
        else:
            words = rng.choices(_COMMON_WORDS, k=num_words)
        return "".join(f"{word} " for word in words)


def build_labelled_texts(
    spark: SparkSession, count: int, example_fn: Callable[[int], dict]
) -> DataFrame:
    """Materialize `example_fn(0)` through `example_fn(count - 1)` as rows of `text` and `spans` (kind, start, end)."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
        )
        arrow_schema = pa.schema(
            [("text", pa.string()), ("spans", pa.list_(span_type))]
        )
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(example_fn, batch["id"].to_pylist())), arrow_schema
            )

    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return materialize(spark.range(count).mapInArrow(generate_batches, schema))
