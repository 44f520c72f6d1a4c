"""Packing must place every token once, exactly as the tokenizer gives it."""

import os
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from breachboard.llm.packing import load_tokenizer, pack_documents


def test_every_token_has_one_place(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "<|endoftext|> x <|endoftext|>"), (-4, "é\u0000 \r\n\t  ñ🙂 \ud7ff"), (-5, "a" * 50_000)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    texts = {r.doc_id: r.text for r in docs.collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            part = ids[at : at + r.length]
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += r.length
        assert at == len(ids)
    tokens = 0
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
        tokens += at
    assert tokens / (2048 * len(sequences)) > 0.95


def test_repeated_rows_and_empty_table(spark):
    rng = random.Random(1)
    rows = [(k % 7, " ".join(["word"] * rng.randint(0, 300))) for k in range(50)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = pack_documents(docs, sequence_tokens=256).collect()
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)
    assert sum(r.start == 0 for r in got) == len(rows)
    assert pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sign", [" ", "\t", "\n", "\u3000"])
def test_very_long_white_space(sign):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for text in (sign * 1_500_000, f"one{sign * 1_000_000}two {sign * 3}\n<|endoftext|>"):
        assert load_tokenizer(path).encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
