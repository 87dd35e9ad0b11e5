"""Token files and packing: exact round trips of odd and repeated texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.packing import pack, pack_documents
from pricelake.llm.token_files import token_file_index
from pricelake.llm.tokens import TextEncoder

ODD = [None, "", " \n ", "One two.", "a\x1cb", "x y z", "<|endoftext|> hi", "İSTANBUL ΣΑΣ é ́a", "a\tb\r\nc", "'S don't I'LL",
       "٣4½", "\x00a ﻿b", "👩‍👩‍👧 ok", "각 각", "KÅ ẗ T̈.", "thing. thing, THING!? thing..", "word " * 5000,
       "longword" * 3000]


def expected(tokenizer, text):
    return [*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, 1]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_plain_encoding(tokenizer):
    found = list(TextEncoder(tokenizer).encode(pa.array(ODD)))
    assert [f.tolist() for f in found] == [expected(tokenizer, t)[:-1] for t in ODD]


def test_encoder_with_a_tokenizer_that_keeps_blanks(tokenizer):
    other = tokenizer.replace("word_bpe_49k", "byte_bpe_50k")
    found = list(TextEncoder(other).encode(pa.array(ODD)))
    assert [f.tolist() for f in found] == [expected(other, t)[:-1] for t in ODD]


def test_token_files_round_trip(make_docs, tokenizer):
    rows = [(3 * i - 5, t) for i, t in enumerate(ODD)] + [(1000, "One two."), (2000, "One two.")]
    random.Random(1).shuffle(rows)
    got = token_file_index(make_docs(rows), tokenizer).orderBy("start").collect()
    start, want = 0, []
    for i, t in sorted(rows):
        ids = expected(tokenizer, t)
        want.append((i, start, len(ids), checksum(ids)))
        start += len(ids)
    assert [tuple(r) for r in got] == want
    assert token_file_index(make_docs(rows).where(F.lit(False)), tokenizer).count() == 0


def test_packing_covers_every_token_once(make_docs, tokenizer):
    rows = [(i, t) for i, t in enumerate(ODD * 3)]
    pieces = pack_documents(make_docs(rows), tokenizer, sequence_tokens=64, group_tokens=20_000).collect()
    docs, sequences = {}, {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] > 0
        docs.setdefault(p["doc_id"], []).append(p)
        sequences.setdefault(p["sequence_id"], []).append(p)
    for i, t in rows:
        own = sorted(docs[i], key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in own) == np.array(expected(tokenizer, t), "<u4").tobytes()
        assert all(p["doc_tokens"] == len(expected(tokenizer, t)) for p in own)
    for members in sequences.values():
        at = 0
        for p in sorted(members, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 64


def test_sequences_are_full_and_costs_near_equal():
    rng = random.Random(2)
    lengths = [rng.randint(1, 5000) for _ in range(3000)]
    used, cost = {}, {}
    for _, _, n, s, _ in pack(lengths):
        used[s] = used.get(s, 0) + n
        cost[s] = cost.get(s, 0) + n + n * n / 2048
    assert len(used) == -(-sum(lengths) // 2048) and max(used.values()) == 2048
    mixed = sorted(c for c in cost.values() if c < 4096)  # sequences that hold one full piece cost 4096
    assert np.std(mixed) < 0.25 * np.mean(mixed)
    assert pack([]) == []
