"""Remove every occurrence of long duplicate byte substrings, using size-tiered suffix arrays in each shard.

The ``passages`` module partitions the text so that identical substrings are co-located. For each batch
of passages, a shard builds a suffix array, merge-scans it against the existing levels, then inserts it.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayshare.llm.arrays import split_batches
from dayshare.llm.corpus import (
    group_by_shard,
    deduplicate_by_key,
    select_document_texts,
    to_utf8_bytes,
)
from dayshare.llm.passages import (
    RUNS_TYPE,
    Dealer,
    Passage,
    Span,
    maximal_runs,
    get_remaining_segments,
    unpack_passages,
    with_spans,
)
from dayshare.llm.suffix_arrays import SuffixArray, TieredSuffixArrays
from dayshare.sources import files
from dayshare.sources.tables import create_small_dataframe

MIN_LENGTH = 400
_ANCHOR_BYTES = 16
_LEVEL_SCHEMA = "shard int, stored binary"
_PARTITIONER_SCHEMA = (
    "window int, anchor int, in_words boolean, spare_first_document boolean, shards long, frequent binary, "
    "min_words int"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that is duplicated within or across documents.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (merged spans, as ``start`` and exclusive ``end``)
    and ``kept`` (the remaining bytes). Matches are computed on the original text, may overlap, and
    never cross document boundaries. Nothing is removed from null, empty or shorter texts. Rows are
    deduplicated by id so that a duplicate row does not match itself, and null ids are dropped.
    """

    def remove_spans(batches):
        for batch in split_batches(batches, "text"):
            texts, removed_spans = batch["text"].to_pylist(), list(
                map(maximal_runs, batch["spans"].to_pylist())
            )
            cleaned_texts = [
                b"".join(get_remaining_segments(text, doc_spans))
                for text, doc_spans in zip(texts, removed_spans)
            ]
            columns = [
                batch["doc_id"],
                list(map(len, texts)),
                pa.array(removed_spans, RUNS_TYPE),
                cleaned_texts,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])

    texts = select_document_texts(docs)
    spans, _ = RepeatIndex.empty(texts, min_length).add(texts)
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return with_spans(texts, spans).mapInArrow(remove_spans, schema)


def with_deduplicated_text(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_words: int | None = None
) -> DataFrame:
    """Deduplicate the ``text`` column as in ``remove_duplicate_substrings``, preserving all other columns.

    Partially removed UTF-8 characters are removed entirely. Documents left empty or whitespace-only are
    dropped; documents without duplicate spans are unchanged, even if their text is null or blank.

    If ``min_words`` is set, shorter duplicates are also removed when they contain at least that many
    words, split on ASCII whitespace.
    """

    @F.udf("string", useArrow=True)
    def remove_spans(text: bytes | None, spans: list[int] | None) -> str | None:
        return text and "".join(
            segment.decode(errors="ignore")
            for segment in get_remaining_segments(text, maximal_runs(spans))
        )

    docs = deduplicate_by_key(docs)
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    spans, _ = RepeatIndex.empty(texts, min_length, min_words=min_words).add(texts)
    df = with_spans(docs.select("doc_id", F.struct("*").alias("row")), spans)
    # Pass null for texts without duplicate spans to avoid serialising them to the Python worker.
    cleaned_text = remove_spans.asNondeterministic()(
        F.when(F.col("spans").isNotNull(), to_utf8_bytes("row.text")), "spans"
    )
    df = df.select("row", cleaned_text.alias("left")).filter(
        F.col("left").isNull() | F.col("left").rlike(r"\S")
    )
    return df.select(
        F.col("row").withField("text", F.coalesce("left", "row.text")).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class RepeatIndex:
    """An incremental suffix array index over ``select_document_texts`` output, with one row per shard and level."""

    dealer: Dealer
    levels: DataFrame

    @classmethod
    def empty(
        cls,
        texts: DataFrame,
        min_length: int = MIN_LENGTH,
        growth_factor: int = 1,
        min_words: int | None = None,
    ) -> "RepeatIndex":
        """Create an empty index sized for ``growth_factor`` times the amount of text in ``texts``."""
        if min_length < 1:
            raise ValueError("min_length must be positive")
        if min_words is not None and min_words < 2:
            raise ValueError("min_words must be at least 2")
        anchor_length = min(
            _ANCHOR_BYTES, (min_length + 1) // 2, min_words or min_length
        )
        partitioner = Dealer(
            min_length, anchor_length, in_words=False, min_words=min_words
        ).fitted(texts)
        return cls(
            replace(partitioner, shards=growth_factor * partitioner.shards),
            create_small_dataframe(texts.sparkSession, [], _LEVEL_SCHEMA),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RepeatIndex":
        """Load an index written by ``save``."""
        partitioner = Dealer(
            **spark.read.parquet(f"{files.literal(path)}/dealer").first().asDict()
        )
        return cls(partitioner, spark.read.parquet(f"{files.literal(path)}/levels"))

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.levels.write.parquet(f"{path}/levels")
        create_small_dataframe(
            self.levels.sparkSession, [asdict(self.dealer)], _PARTITIONER_SCHEMA
        ).write.parquet(f"{path}/dealer")

    def add(
        self, texts: DataFrame, batch_size: int = 4096
    ) -> tuple[DataFrame, "RepeatIndex"]:
        """Index documents with new ids, returning the duplicate spans found and the updated index.

        Spans are rows of ``doc_id``, ``start`` and ``end``. They may overlap and may refer to previously
        indexed documents. The union of the spans from all calls covers exactly the corpus's duplicate bytes.
        """
        min_length = self.dealer.window
        anchor_length = self.dealer.anchor
        min_words = self.dealer.min_words

        def find_duplicate_spans(
            passages: list[Passage], levels: list[bytes]
        ) -> Iterator[Span]:
            index = TieredSuffixArrays(
                min_length,
                anchor_length,
                map(SuffixArray.from_bytes, levels),
                min_words,
            )
            sorted_passages = sorted(passages, key=lambda passage: passage.doc_id)
            for batch in map(SuffixArray.of, batched(sorted_passages, batch_size)):
                yield from index.scan(batch)
                index.insert(batch)

        def update_levels(key: tuple, table: pa.Table) -> pa.Table:
            levels = map(
                SuffixArray.from_bytes, table["stored"].drop_null().to_pylist()
            )
            index = TieredSuffixArrays(min_length, anchor_length, levels)
            for batch in map(
                SuffixArray.of, batched(unpack_passages(table), batch_size)
            ):
                index.insert(batch)
            serialised_levels = pa.array(
                [level.to_bytes() for level in index.levels.values()], pa.binary()
            )
            return pa.table(
                {
                    "shard": pa.repeat(key[0], len(serialised_levels)),
                    "stored": serialised_levels,
                }
            )

        df = self.dealer.deal(texts).unionByName(self.levels, allowMissingColumns=True)
        return self.dealer.search(df, find_duplicate_spans), replace(
            self, levels=group_by_shard(df).applyInArrow(update_levels, _LEVEL_SCHEMA)
        )
