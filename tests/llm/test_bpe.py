"""Test pre-tokenization against the reference regex and BPE encoding against tiktoken."""

import base64
import random
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.comparing import records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    make_overlapping_texts,
    with_conflicting_columns,
)
from varve.llm.bpe import Vocabulary, decode, encode
from varve.llm.jobs import RANKS_FILE, tokenizer_file
from varve.llm.piece_cache import PieceCache
from varve.llm.pretokens import PreTokenizer
from varve.llm.texts import CODE_POINTS, Texts
from varve.llm.unicode import LETTER, NUMBER, SPACE, character_classes

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_file(RANKS_FILE))


@pytest.fixture
def library():
    return library_encoding()


@cache
def library_encoding():
    lines = map(bytes.split, tokenizer_file(RANKS_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("' \nsl1!", repeat=length)
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    pieces = PreTokenizer().pieces(Texts.of(pa.array(texts))).to_arrow().to_pylist()
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("kind", "pattern"), [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")]
)
def test_character_classes_match_tiktoken(kind, pattern):
    all_chars = "".join(
        chr(code) for code in range(CODE_POINTS) if not 0xD800 <= code < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched = bytes(matcher.encode_ordinary(all_chars)).decode()
    assert (character_classes() == kind).nonzero()[0].tolist() == list(
        map(ord, matched)
    )


def test_encoding_matches_tiktoken_on_random_texts(vocabulary, library):
    rng = random.Random(1)
    alphabets = [
        "ab",
        "the and ing",
        " \n",
        "=-*",
        "0123456789 ",
        "的一是不了人我在",
        "éèàü' stdm",
        "😀 ️",
    ]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(120)))
        for _ in range(3000)
    ]
    ids, bounds = vocabulary.encode(Texts.of(pa.array(texts)))
    assert [
        ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == library.encode_ordinary_batch(texts)


def test_cache_eviction_preserves_results():
    misses, cache = [], PieceCache(capacity=4)

    def encode_as_bytes(pieces):
        misses.extend(pieces)
        texts = Texts.of(pa.array(pieces))
        return texts.data.astype("int32"), texts.bounds

    for batch in (["a", "b", "a"], ["b", "c", "d", "e"], ["a", "e"]):
        texts = Texts.of(pa.array(batch))
        assert (
            bytes(cache.encode(texts, texts, encode_as_bytes)[0].tolist())
            == "".join(batch).encode()
        )
    assert b"".join(misses) == b"abcdee"


def test_encode_decode_round_trip(spark, vocabulary, library):
    rows = (
        make_overlapping_texts(1, 40, 100)
        + make_edge_case_rows()
        + [(1, "ab" * 20_000), (2, "a long text, " * 100_000)]
    )
    encoded = encode(
        with_conflicting_columns(documents(spark, rows)), vocabulary, round_trip=True
    )
    actual = records(
        decode(encoded.withColumnRenamed("decoded", "at_once"), vocabulary)
    )
    assert len(actual) == len(rows)
    for row in actual:
        text = (row["text"] or "").encode()
        assert row["ids"] == library.encode_ordinary(text.decode())
        assert row["decoded"] == row["at_once"] == text
        bounds = [*row["offsets"], len(text)]
        assert [
            text[start:end] for start, end in zip(bounds, bounds[1:])
        ] == library.decode_tokens_bytes(row["ids"])


def test_handles_invalid_utf8_null_ids_and_empty_input(spark, vocabulary):
    # The 0xFF byte is deliberately invalid UTF-8.
    encoded = encode(
        spark.sql("SELECT cast(x'61ff62' AS string) AS text"),
        vocabulary,
        round_trip=True,
    )
    assert encoded.select("decoded").first()[0] == "a�b".encode()
    assert (
        decode(spark.sql("SELECT cast(NULL AS array<int>) AS ids"), vocabulary).first()[
            "decoded"
        ]
        == b""
    )
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
