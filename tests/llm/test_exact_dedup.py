import hashlib
import random

from pyspark.sql import functions as F

from dayshare.llm.cuckoo import CuckooFilter
from dayshare.llm.exact_dedup import ContentIndex, exact_duplicate_groups
from tests.llm import brute_force
from tests.llm.samples import collect_by_id, documents


class CollidingIndex(ContentIndex):
    """An index that forces hash collisions by mapping all content to four digests."""

    def digest_of(self, content):
        return F.pmod(F.xxhash64(content), 4)


def expected_rows(texts: dict[int, str]) -> list[tuple]:
    digests = {
        doc_id: hashlib.sha256("".join(brute_force.words(text)).encode())
        for doc_id, text in texts.items()
    }
    groups = sorted(brute_force.find_exact_duplicate_groups(texts).items())
    return [
        (doc_id, group[0], len(group), doc_id == group[0], digests[doc_id].hexdigest())
        for doc_id, group in groups
    ]


def test_duplicate_groups_match_brute_force(docs, texts):
    assert sorted(map(tuple, exact_duplicate_groups(docs).collect())) == expected_rows(
        texts
    )


def test_hash_collisions_are_resolved_by_content(spark, docs, texts):
    decisions_df, _ = CollidingIndex.empty(spark, 2).insert(docs)
    assert sorted(map(tuple, decisions_df.collect())) == expected_rows(texts)


def test_reloaded_index_reflects_inserts_and_deletes(spark, tmp_path):
    first_batch = {doc_id: f"text {doc_id}" for doc_id in range(10)}
    _, index = CollidingIndex.empty(spark, 2).insert(documents(spark, first_batch))
    index.delete(documents(spark, {0: "text3", 1: "never inserted"})).save(
        str(tmp_path / "index")
    )

    second_batch = {4: "text 4", 20: "text   5  ", 21: "text 3", 22: "new", 23: " new"}
    decisions_df, index = CollidingIndex.load(spark, str(tmp_path / "index")).insert(
        documents(spark, second_batch)
    )
    assert {
        doc_id: row.keep_id for doc_id, row in collect_by_id(decisions_df).items()
    } == {4: 4, 20: 5, 21: 21, 22: 23, 23: 23}
    assert sorted(collect_by_id(index.contents)) == [0, 1, 2, 4, 5, 6, 7, 8, 9, 21, 23]


def test_cuckoo_filter_resizes_on_overflow_without_false_negatives():
    rng = random.Random(3)
    digests = [rng.getrandbits(64) - 2**63 for _ in range(60_000)]
    cuckoo = CuckooFilter()
    assert len(cuckoo.admit(digests)) < 30
    assert 60_000 <= len(cuckoo.tags) <= 2**17

    cuckoo = CuckooFilter(cuckoo.tags.tobytes(), cuckoo.digests.tobytes())
    cuckoo.delete(digests[::2] + [12345])
    assert all(digest in cuckoo for digest in digests[1::2])
    assert sum(digest in cuckoo for digest in digests[::2]) < 30
    assert cuckoo.admit(digests[1:6:2]).tolist() == sorted(digests[1:6:2])


def test_inserted_false_positive_remains_after_deleting_colliding_digest():
    original = 7 << 40
    false_positive = 7 << 40 | 1 << 30
    cuckoo = CuckooFilter()
    assert cuckoo.admit([original, false_positive]).tolist() == [false_positive]
    cuckoo.delete([original])
    assert false_positive in cuckoo


def test_empty_input_returns_no_groups(no_docs):
    assert exact_duplicate_groups(no_docs).count() == 0
