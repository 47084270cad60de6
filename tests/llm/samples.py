"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from dayshare.sources.tables import create_small_dataframe

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "shard slot offset cell arc row spans left score quality fingerprint component_id digest content keep_id kept "
    "count queue ids block training doc_tokens start a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "two words",
    "ÄÖÜ äöü İ ß 日本語 😀 a b c d e\x1cf \x00 nul",
    "it's they'RE  we'll\n\n<|endoftext|> 12345 x",
    "a" * 1500,
    "ab " * 700,
]


def prose(chance: random.Random, n_words: int, line_words: int = 25) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = "an be chi do el fu gar hé is ko lu mö ne or pa".split()
    words = [
        "".join(chance.choices(syllables, k=chance.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    lines = (
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, n_words, line_words)
    )
    return "\n".join(lines)


def replace_random_words(chance: random.Random, text: str, n_edits: int) -> str:
    """Replace up to ``n_edits`` randomly chosen words."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[chance.randrange(len(words))] = f"edit{chance.randrange(1000)}"
    return " ".join(words)


def make_edge_case_texts() -> dict[int, str | None]:
    """Build a corpus of edge cases, exact and near duplicates, shared passages and one very long text.

    Document IDs include negative values, zero and the int64 limits.
    """
    rng = random.Random(7)
    regular_texts = [prose(rng, rng.randrange(1, 300)) for _ in range(40)]
    original = prose(rng, 600)
    passage = prose(rng, 110)
    texts = (
        EDGE_CASE_TEXTS * 2
        + regular_texts
        + [original] * 12
        + [original.replace(" ", "  ", 3), original.upper()]
    )
    texts += [replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(15)]
    texts += [
        f"{prose(rng, 60)} {passage[start:]} {prose(rng, 60)}"
        for start in range(0, 400, 40)
    ]
    repeated_passage = prose(rng, 90)
    texts += [
        f"{repeated_passage} between {repeated_passage}",
        f"{prose(rng, 60_000)} {regular_texts[3]} {passage}",
    ]
    rng.shuffle(texts)
    return dict(zip([-(2**63), -5, 2**63 - 1, *range(0, 3 * len(texts), 3)], texts))


def get_source(doc_id: int) -> str | None:
    """Assign a skewed source: half of all documents share one hot key, and some get null."""
    return ["hot", "a", "hot", "b", "hot", "c", "hot", None][doc_id % 8]


def documents(
    spark: SparkSession, texts: Mapping | Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame that includes all of ``CONFLICTING_COLUMNS``."""
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "mine")
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": get_source(doc_id or 0),
            **extra_columns,
        }
        for doc_id, text in pairs
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_small_dataframe(
        spark,
        rows,
        schema + "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS),
    ).coalesce(n_partitions)


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
