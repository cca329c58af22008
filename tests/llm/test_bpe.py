import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickframe.llm.bpe import _encode_texts, decode, encode, encode_and_decode, tokenizer_path

TEXTS = ["Hello  wörld's\n<|endoftext|>12 Σας ΑΣ!!%% it's I’ll", None, "", "   ", "a\x1cb c\x85d\xa0e f",
         "é ́x İstanbul ǅ", "word, " * 40_000, "same words same words", "same words same words",
         "x<|startoftext|>y z", "日本語 テキスト 🙂🙂", "tab\tand\r\nline \x1f end"]


def test_ids_and_text_equal_the_tokenizers(spark):
    rows = [(i if i % 3 else None, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    reference = Tokenizer.from_file(tokenizer_path())
    for shared in (1 << 10, 1):
        got = decode(encode(docs, tokenizer_path(), shared), tokenizer_path()).collect()
        assert len(got) == len(rows)
        for r in got:
            want = reference.encode(r.text or "", add_special_tokens=False).ids
            assert np.frombuffer(bytes(r.token_ids), "<u4").tolist() == want, r.text
            assert r.decoded == reference.decode(want, skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, tokenizer_path()), tokenizer_path()).collect() == []


def test_one_step_equals_two(spark):
    docs = spark.createDataFrame([(1, "Two words and ünusual ones", 5), (2, None, 6), (3, "", 7)], "doc_id long, text string, x int")
    two = decode(encode(docs, tokenizer_path()).drop("text"), tokenizer_path())
    one = encode_and_decode(docs, tokenizer_path(), shared_words=2)
    assert one.schema == two.schema and sorted(one.collect()) == sorted(two.collect())


def test_memory_does_not_follow_the_batch():
    """A batch of 4 MB is split into 1.3 million words, but not all at once."""
    with open(tokenizer_path(), encoding="utf-8") as file:
        encode_batches = _encode_texts(file.read(), SimpleNamespace(value={"an": b"\1\0\0\0"}))
    batch = pa.record_batch({"text": ["an " * 1000] * 1400})
    tracemalloc.start()
    try:
        rows = sum(len(part) for part in encode_batches(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1400
    assert peak < 40 << 20
