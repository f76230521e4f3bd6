"""Encode and decode documents with a byte-level BPE tokenizer stored in the `tokenizers` JSON format.

No shuffle is needed. Each task splits its texts on spaces, builds a trie of the distinct words and encodes them in one
traversal. The `tokenizers` package only runs the configured normalizer and pre-tokenizer, whose Unicode tables define
the word boundaries.
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, size
from tokenizers import Tokenizer

from aircast.errors import InvalidDataError
from aircast.llm.batches import (
    ChunkCache,
    ChunkedTexts,
    WorkerSingleton,
    to_byte_buffer,
    slice_by_size,
    slice_texts,
)
from aircast.llm.bpe_trie import TrieEncoder
from aircast.llm.documents import valid_utf8_text
from aircast.sources.files import read_bytes

_OUTPUT_SIZE = 2**19
_PLAIN_WORD_PATTERN = re.compile(" [a-zß-öø-ÿ]+")


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document, returning one row per input row with `doc_id`, token `ids` and `n_tokens`.

    Special tokens in the text are recognized, but none are added. No truncation or padding is applied. Null or empty
    text produces no tokens. Null and duplicate document IDs pass through, empty input returns no rows, and other
    columns are ignored.
    """
    encoded_df = _map_with_codec(
        _texts(docs_df), tokenizer_path, _encode_batch, "ids array<int>"
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` with the tokenizer's decoder, returning one row per input row with `doc_id` and `text`.

    Special tokens are kept. Unknown and null token IDs are skipped, and a null array decodes to an empty string.
    """

    def decode_batch(
        codec: BpeCodec, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_by_size(
            batch["ids"].value_lengths().to_numpy(), _OUTPUT_SIZE
        ):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "text": codec.decode(batch["ids"][row_slice]),
                }
            )

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    return _map_with_codec(
        encoded_df.select("doc_id", ids), tokenizer_path, decode_batch, "text string"
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass, adding a `decoded` column that shows what the tokenizer preserves of each text."""

    def round_trip_batch(
        codec: BpeCodec, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        return (
            part.append_column("decoded", codec.decode(part["ids"]))
            for part in _encode_batch(codec, batch)
        )

    result_df = _map_with_codec(
        _texts(docs_df),
        tokenizer_path,
        round_trip_batch,
        "ids array<int>, decoded string",
    )
    return result_df.withColumn("n_tokens", size("ids").cast("long"))


class BpeCodec:
    """Encodes and decodes Arrow arrays using a parsed tokenizer spec."""

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._trie = TrieEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_regex = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({special_regex or '(?!)'})")

        preprocessing = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        tokenizer = Tokenizer.from_str(
            json.dumps(
                {**preprocessing, "model": {"type": "BPE", "vocab": {}, "merges": []}}
            )
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._plain_spelling = self._spelling_of_plain_words()
        self._encodings = ChunkCache(self._encode_chunks, pa.list_(pa.int32()))

        # Without a decoder, the raw token strings are joined with spaces.
        id_to_bytes = {
            token_id: text.encode() for text, token_id in model["vocab"].items()
        }
        if spec["decoder"]:
            byte_decoder = _build_byte_decoder()
            id_to_bytes = {
                token_id: bytes(map(byte_decoder.get, text))
                for text, token_id in model["vocab"].items()
            }
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in self._specials.items()
        }
        self._texts = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._separator = b"" if spec["decoder"] else b" "

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token IDs of each text in small batches, preserving input order."""
        data, offsets = to_byte_buffer(texts)
        chunks = ChunkedTexts(data, offsets, _find_word_boundaries(data))
        encodings = self._encodings.results(chunks.distinct)
        for row_slice in slice_texts(texts, _OUTPUT_SIZE):
            nested = chunks.per_text(encodings, row_slice)
            yield pa.ListArray.from_arrays(
                nested.values.offsets.take(nested.offsets), nested.values.values
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to a string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._texts.take(
            np.minimum(flat_ids.view(np.uint32), len(self._texts) - 1)
        )
        valid_cumsum = np.concatenate(
            [[0], np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))]
        )
        offsets = valid_cumsum[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        pretokenized = [self._pieces(chunk) for chunk in chunks]
        special_encodings = {
            token_id: [token_id] for token_id in self._specials.values()
        }
        encodings = special_encodings | self._trie.encode(
            set(chain.from_iterable(pretokenized)) - special_encodings.keys()
        )
        ids = [
            [token_id for word in words for token_id in encodings[word]]
            for words in pretokenized
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _pieces(self, chunk: str) -> list[str | int]:
        """Pre-tokenize a chunk into a sequence of words and special token IDs."""
        if self._plain_spelling and _PLAIN_WORD_PATTERN.fullmatch(chunk):
            return [chunk.encode().decode("latin-1").translate(self._plain_spelling)]
        pieces = []
        for part in self._special_pattern.split(chunk):
            if part in self._specials:
                pieces.append(self._specials[part])
            else:
                pieces += [word for word, _ in self._split(self._normalise(part))]
        return pieces

    def _spelling_of_plain_words(self) -> dict[int, str] | None:
        """Return a fast-path translation table for space-prefixed lowercase Latin words.

        Returns None if no table reproduces the output of the configured normalizer and pre-tokenizer.
        """
        sample = "".join(
            filter(
                lambda char: _PLAIN_WORD_PATTERN.fullmatch(f" {char}"),
                map(chr, range(256)),
            )
        )
        expected = [word for word, _ in self._split(self._normalise(f" {sample}"))]
        byte_encoder = {byte: char for char, byte in _build_byte_decoder().items()}
        tables = byte_encoder, byte_encoder | {ord(" "): ""}
        return next(
            (
                t
                for t in tables
                if expected == [f" {sample}".encode().decode("latin-1").translate(t)]
            ),
            None,
        )


def _texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("doc_id", valid_utf8_text().alias("text"))


def _encode_batch(codec: BpeCodec, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_offset = 0
    for row_slice in slice_texts(batch["text"]):
        for ids in codec.encode(batch["text"][row_slice]):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].slice(row_offset, len(ids)), "ids": ids}
            )
            row_offset += len(ids)


def _map_with_codec(
    df: DataFrame, tokenizer_path: str, batch_fn: Callable, output_schema: str
) -> DataFrame:
    """Apply `batch_fn` to each batch. The tokenizer is read once and broadcast, so executors don't need the file."""
    spec = json.loads(read_bytes(df.sparkSession, tokenizer_path))
    _validate_tokenizer_spec(spec)
    codec = WorkerSingleton(df.sparkSession, BpeCodec, spec)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (part for batch in batches for part in batch_fn(codec.get(), batch))

    return df.mapInArrow(
        map_partition,
        f"doc_id {df.schema['doc_id'].dataType.simpleString()}, {output_schema}",
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    decoder = spec["decoder"]
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        token["normalized"] and spec["normalizer"] for token in spec["added_tokens"]
    ]
    unsupported += [
        last_step.get("add_prefix_space"),
        decoder and decoder["type"] != "ByteLevel",
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise InvalidDataError(
            "Only byte-level BPE with plain special tokens and no dropout or prefixes is supported."
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark bytes guaranteed to start a word: whitespace after a visible character, or period/comma after a letter."""
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = data[:-1].view(np.int8) > ord(" ")
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = np.roll((data >= ord("a")) & (data <= ord("z")), 1)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    return (after_visible & is_space) | (after_letter & is_punct)


def _build_byte_decoder() -> dict[str, int]:
    """Map byte-level token characters to bytes. Visible bytes map to themselves; the rest are numbered from U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }
