"""The corpus pipeline over a small made-up data folder."""

import os
import random
from hashlib import sha256

import pytest

import corpus_pipeline

WORDS = ["".join(random.Random(k).choices("abcdefghiklmnoprstu", k=3 + k % 6)) for k in range(700)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    item = prose(1000, 15)
    # The credential is made up for the test.
    texts = {1: prose(1, 80), 2: prose(1, 80), 3: prose(1, 80) + " end", 4: prose(4, 60) + " " + item + " " + prose(5, 60),
             5: prose(6, 30) + " password=abcd1234efgh " + prose(7, 30), 6: "123 456", 7: None, 8: prose(8, 300), 9: ""}
    docs = spark.createDataFrame(
        [(k, t, "en" if k % 3 else None, None if k == 8 else "web", len(t or ""), "x") for k, t in texts.items()],
        "doc_id long, text string, lang string, source string, n_chars long, ids string",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    seen = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, str(tmp_path))
        assert seen.columns == docs.columns, name
    left = {r.doc_id: r.text for r in seen.collect()}
    assert set(left) == {1, 4, 5, 8} and left[1] == texts[1] and left[8] == texts[8]
    assert item not in left[4] and left[4].startswith(prose(4, 60)) and "abcd1234efgh" not in left[5]

    ids = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(ids) == {1, 4, 5, 8} and all(r.n_tokens == len(r.ids) > 2 for r in ids.values())
    assert all(r.decoded_sha256 == sha256(left[k].encode()).hexdigest() for k, r in ids.items())
