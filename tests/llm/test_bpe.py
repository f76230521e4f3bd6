"""Tests of BPE encoding and decoding against the `tokenizers` package and a naive reference implementation."""

import json
import os
import random
from collections import Counter
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aircast.errors import InvalidDataError
from aircast.llm.bpe import BpeCodec, decode, encode
from aircast.llm.bpe_trie import TrieEncoder
from aircast.llm.queries import TOKENIZER_FILE, read_corpus_table, token_digests
from tests.llm.support import bag, documents, edge_case_documents, sha256, table

TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json"]
EDGE_CASE_TOKENS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
]
EDGE_CASE_TOKENS += ["é", *" \n\r\x1c\x85\xa0aé1Σİ!"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name):
    return BpeCodec(
        json.loads(Path(tokenizer_path(name)).read_bytes())
    ), Tokenizer.from_file(tokenizer_path(name))


def reference_bpe_merge(symbols, merges):
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(10))
def test_trie_encoder_matches_reference_merge(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "a$", "b$"]
    merges = []
    while len(merges) < 25:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if (
            not left.endswith("$")
            and left + right not in tokens
            and len(left + right) < 7
        ):
            merges.append((left, right))
            tokens.append(left + right)
    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    ]
    encodings = TrieEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, "$"
    ).encode(words)
    for word in words:
        assert [
            tokens[token_id] for token_id in encodings[word]
        ] == reference_bpe_merge([*word[:-1], word[-1] + "$"], merges)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TOKENS) | st.text(max_size=6)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec, reference = both(name)
    (ids,) = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_edge_case_documents_round_trip_losslessly(spark):
    rows = [*edge_case_documents(), (1, "ab" * 30_000)]
    path = tokenizer_path(TOKENIZER_FILES[1])
    encoded_df = encode(documents(spark, rows), path)
    assert bag(decode(encoded_df, path)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    expected = [
        (doc_id, len(both(TOKENIZER_FILES[1])[1].encode(text or "").ids))
        for doc_id, text in rows
    ]
    assert bag(encoded_df, "doc_id", "n_tokens") == Counter(expected)
    assert decode(encode(documents(spark, []), path), path).isEmpty()


def test_decode_skips_unknown_and_null_ids(spark):
    encoded_df = table(
        spark,
        [(1, None), (2, [64, None, -1, 10**6, 65])],
        "doc_id long, ids array<long>",
    )
    assert bag(decode(encoded_df, tokenizer_path(TOKENIZER_FILE))) == Counter(
        [(1, ""), (2, "a b")]
    )


def test_encode_rejects_unsupported_tokenizer(spark, tmp_path):
    spec = json.loads(Path(tokenizer_path(TOKENIZER_FILE)).read_bytes()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(InvalidDataError):
        encode(documents(spark, []), str(tmp_path / "other.json"))


def test_sample_corpus_digests_match_reference_tokenizer(spark, small):
    reference = both(TOKENIZER_FILE)[1]
    expected = Counter()
    for row in read_corpus_table(spark, small, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected[
            row.doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)
        ] += 1
    assert bag(token_digests(spark, small)) == expected
