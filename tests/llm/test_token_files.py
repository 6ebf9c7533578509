import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import collect_dicts, rows
from tradeflow.llm.bit_packing import pack_bits, unpack_bits
from tradeflow.llm.plans import token_checksums
from tradeflow.llm.token_files import TokenCorpus, resolve_tokenizer_path, write_tokens
from tradeflow.llm.tokenizing import BatchEncoder

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "a",
    "é",
    "ß",
    "'s",
    "'",
    "1",
    ".",
    "字",
    "\0",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return BatchEncoder(Path(path).read_text(encoding="utf-8"))


def collect_sorted_pieces(pieces_df) -> list[dict]:
    pieces = sorted(collect_dicts(pieces_df), key=lambda row: row["start"])
    return [row | {"ids": np.frombuffer(row["ids"], "<u4").tolist()} for row in pieces]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_round_trips_from_offset_for_all_widths(width):
    values = np.append(
        np.random.default_rng(width).integers(0, 2**width, 100), 2**width - 1
    )
    packed = pack_bits(values, width)
    assert int.from_bytes(packed, "little") == sum(
        int(value) << (n * width) for n, value in enumerate(values)
    )
    assert len(packed) == -(-101 * width // 8)
    assert unpack_bits(packed, width, 37, 101).tolist() == values[37:].tolist()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("added", [[], ["e.g"], ["one\ntwo"]])
def test_splitting_on_punctuation_and_newlines_preserves_token_ids(path, added):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_tokens(added)
    texts = [
        "see e.g. one\ntwo,three!?\n\nit's: 1,000.5;x",
        "a×.b é, ). end.\n next\n\n",
        "see, e.g;one",
    ]
    encoder = BatchEncoder(tokenizer.to_str())
    for text in texts:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_words_are_reencoded_when_cache_limit_is_exceeded(path, encode, monkeypatch):
    monkeypatch.setattr("tradeflow.llm.tokenizing._REMEMBERED_BYTES", 100)
    small_cache_encoder = BatchEncoder(Path(path).read_text(encoding="utf-8"))
    for text in (
        "x" * 500,
        *(random_text(seed, 200, vocabulary=99) for seed in range(3)),
    ):
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_token_checksums_match_reference_tokenizer(spark, data_dir, encode, many_tasks):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(token_checksums(spark, data_dir)) == rows(expected)


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, tmp_path, path, encode, many_tasks
):
    pieces = collect_sorted_pieces(
        write_tokens(
            documents(spark, EDGE_CASE_DOCUMENTS), str(tmp_path), path, 50_256
        ).documents()
    )
    assert rows([(row["doc_id"], row["ids"]) for row in pieces]) == rows(
        [(doc_id, [*encode(text), 50_256]) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    )
    doc_ids = [row["doc_id"] for row in pieces]
    assert doc_ids == sorted(doc_ids[:-3]) + [None] * 3
    assert [row["start"] for row in pieces] == np.cumsum(
        [0] + [len(piece["ids"]) for piece in pieces[:-1]]
    ).tolist()


def test_small_vocabulary_uses_minimal_bit_width_and_supports_range_reads(
    spark, tmp_path, many_tasks
):
    tokenizer = Tokenizer(
        models.WordLevel({f"w{n}": n for n in range(20)}, unk_token="w0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(tokenizer_path := str(tmp_path / "small.json"))
    texts = [random_text(n, n % 30, vocabulary=20) for n in range(200)]
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        documents(spark, enumerate(texts)),
        output_dir,
        tokenizer_path,
        end_id=20,
        block_ids=50,
    )

    blocks = pq.read_table(f"{output_dir}/blocks").to_pylist()
    assert all(len(block["packed"]) == -(-5 * block["length"] // 8) for block in blocks)
    expected_ids = [
        token_id for text in texts for token_id in [*tokenizer.encode(text).ids, 20]
    ]
    corpus = TokenCorpus(spark, output_dir)
    for start, end in [
        (0, 1),
        (777, 779),
        (123, 2345),
        (len(expected_ids) - 3, 10**6),
        (9, 9),
        (10**6, 10**7),
    ]:
        pieces = collect_sorted_pieces(corpus.between(start, end))
        assert [
            token_id for piece in pieces for token_id in piece["ids"]
        ] == expected_ids[start:end]


def test_empty_input_writes_empty_corpus_and_overwrite_is_rejected(
    spark, tmp_path, path
):
    assert (
        write_tokens(documents(spark, []), str(tmp_path), path, 2).documents().collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), str(tmp_path), path, 2)
