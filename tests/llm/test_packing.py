"""Length buckets against all possible boundaries, and the batches against their budget."""

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from caudal.llm import jobs, packing


def test_boundaries_are_the_best_there_are():
    rng = np.random.default_rng(2)
    for buckets in (1, 2, 3, 4):
        for _ in range(20):
            longest = np.sort(rng.choice(50, 8, replace=False)).astype(float)
            rows = rng.integers(1, 20, 8).astype(float)
            padded = lambda ends: sum(r * min(e for e in ends if e >= x) for x, r in zip(longest, rows))
            best = min(padded([*inner, longest[-1]]) for k in range(buckets) for inner in combinations(longest[:-1], k))
            ends = packing.boundaries(longest, rows, buckets)
            assert len(ends) <= buckets and padded(ends) == best


def test_batches_hold_every_row_and_keep_the_budget(spark):
    texts = [None, "", "w " * 5000, "a, b."] + ["w " * (i % 300) for i in range(2000)]
    docs = spark.createDataFrame([(i if i % 50 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    rows = packing.pack(docs, budget=1024, slice_rows=200, buckets=6).collect()
    assert len(rows) == len(texts) and sum(r.n_tokens for r in rows) == 5000 + 4 + sum(i % 300 for i in range(2000))
    batches = defaultdict(list)
    for r in rows:
        assert r.n_tokens <= r.bucket_tokens
        batches[r.batch_id].append(r)
    for batch in batches.values():
        assert len({r.bucket_tokens for r in batch}) == 1
        assert len(batch) == 1 or len(batch) * batch[0].bucket_tokens <= 1024
        assert sorted(r.place for r in batch) == list(range(len(batch)))
    assert packing.pack(docs.limit(0)).count() == 0


def test_lengths_are_token_counts(spark, tmp_path):
    texts = [None, "", "unbelievably heterogeneous", "\u6f22\u5b57" * 480] + ["w " * i for i in range(40)]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    for packed in (jobs.packed_documents(spark, str(tmp_path)), corpus_pipeline.batches(spark, docs, str(tmp_path))):
        assert {r.doc_id: r.n_tokens for r in packed.collect()} == want
