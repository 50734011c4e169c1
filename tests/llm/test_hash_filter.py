import numpy as np
import pytest

from forecourt.llm import suffix_dedup
from forecourt.llm.arrays import mix64
from forecourt.llm.hash_filter import prefilter_by_key_hash
from forecourt.llm.suffix_dedup import SuffixIndex, remove_repeats
from tests.llm.corpus import collect_sorted_by_id, make_documents, prose


@pytest.mark.parametrize(
    ("wanted", "most_bytes", "most_others"),
    [(500, 1 << 20, 1000), (500, 8, 20_000), (0, 8, 0)],
)
def test_no_false_negatives_and_few_false_positives_given_enough_memory(
    spark, wanted, most_bytes, most_others
):
    def hash_ids(batch):
        return mix64(batch["id"].to_numpy().astype(np.uint64))

    filtered = prefilter_by_key_hash(
        spark.range(20_000), spark.range(wanted), hash_ids, wanted, most_bytes
    )
    retained_ids = {row.id for row in filtered.collect()}
    assert retained_ids >= set(range(wanted))
    assert len(retained_ids) - wanted <= most_others


def test_prefilter_prunes_most_of_suffix_index_for_small_batch(
    spark, tmp_path, monkeypatch
):
    index = SuffixIndex(spark, str(tmp_path))
    indexed_texts = [prose(seed, 200) for seed in range(200)]
    candidate_counts = []
    index.add(make_documents(spark, indexed_texts), batch=0)

    def remove_repeats_spy(docs, match_bytes, indexed):
        candidate_counts.append(indexed.count())
        return remove_repeats(docs, match_bytes, indexed)

    monkeypatch.setattr(suffix_dedup, "remove_repeats", remove_repeats_spy)
    duplicate, unique = collect_sorted_by_id(
        index.add(make_documents(spark, [indexed_texts[7], prose("fresh")]), batch=1)
    )
    assert (duplicate.n_removed, unique.n_removed) == (duplicate.n_bytes, 0)
    estimated_suffix_count = sum(len(text.encode()) for text in indexed_texts) / 18
    assert 0 < candidate_counts[0] < estimated_suffix_count / 10
