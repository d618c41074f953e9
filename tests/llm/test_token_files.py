"""Round-trip tests for directly addressable codes and the token files built on them."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import records, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    make_overlapping_texts,
    with_conflicting_columns,
)
from varve.llm.addressable import (
    AddressableCodes,
    optimal_chunk_widths,
    encode_integers,
)
from varve.llm.jobs import TOKENIZER_FILE, tokenizer_file
from varve.llm.paged import PagedWords
from varve.llm.texts import Texts
from varve.llm.token_files import (
    CachedTokenizer,
    read_manifest,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from varve.runtime.session import default_settings


class CountingFile:
    """In-memory file stub that implements only ``read_at`` and records the size of each read request."""

    def __init__(self, data):
        self.data, self.requests = data, []

    def read_at(self, size, offset):
        self.requests.append(size)
        return self.data[offset : offset + size]


def in_memory(words):
    return words


def in_a_file(words):
    return PagedWords(
        pa.BufferReader(b"other" + words.tobytes()), 5, words.nbytes, page_words=3
    )


@pytest.mark.parametrize("held", [in_memory, in_a_file])
@pytest.mark.parametrize("count", [0, 1, 63, 64, 512, 513, 20_000])
@pytest.mark.parametrize("bits", [1, 16, 32])
def test_random_access_to_values_and_ranges(count, bits, held):
    rng = np.random.default_rng(count)
    values = (rng.integers(0, 2**bits, count) >> rng.integers(0, bits, count)).astype(
        np.uint32
    )
    codes = AddressableCodes(held(encode_integers(values)))
    positions = rng.permutation(count)
    assert len(codes) == count and (codes.at(positions) == values[positions]).all()
    for start, stop in [
        (0, count),
        (count, count),
        *np.sort(rng.integers(0, count + 1, (20, 2))),
    ]:
        assert codes.between(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        codes.at([count])


@pytest.mark.parametrize("width", range(1, 33))
def test_round_trip_for_every_chunk_width(width):
    values = np.random.default_rng(width).integers(2 ** (width - 1), 2**width, 200)
    codes = AddressableCodes(in_a_file(encode_integers(values)))
    assert optimal_chunk_widths(values) == [width]
    assert (
        codes.at(np.arange(200)).tolist()
        == codes.between(0, 200).tolist()
        == values.tolist()
    )


def test_lookup_reads_few_pages_and_caches_them():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**16, 1_000_000) >> rng.integers(0, 16, 1_000_000)
    file = CountingFile(encode_integers(values).tobytes())
    max_value_index = values.argmax()
    codes = AddressableCodes(PagedWords(file, 0, len(file.data)))
    assert codes.at([max_value_index]) == values[max_value_index]
    assert (
        len(file.requests) <= 3 * len(optimal_chunk_widths(values))
        and sum(file.requests) < len(file.data) / 25
    )
    assert (codes.between(0, len(values)) == values).all()
    assert sum(file.requests) <= len(file.data)


def test_truncated_file_raises_eof_error():
    words = encode_integers(np.arange(100_000))
    with pytest.raises(EOFError):
        AddressableCodes(
            PagedWords(CountingFile(words.tobytes()[:-9]), 0, words.nbytes)
        ).between(0, 100_000)


def test_encodes_small_values_compactly_and_rejects_truncated_data():
    values = np.where(np.arange(64_000) % 100, 7, 50_000)
    words = encode_integers(values)
    assert optimal_chunk_widths(values) == [3, 13]
    assert words.nbytes * 8 < 4.5 * len(values)
    with pytest.raises(ValueError):
        AddressableCodes(words[:-1])


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_tokenizer_matches_reference(name):
    rng = random.Random(1)
    fragments = [
        *filter(None, EDGE_CASE_TEXTS),
        *"'  \n\tsd1.,!)é",
        "'ll",
        "word",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    ids, bounds = CachedTokenizer(tokenizer_file(name)).encode(
        Texts.of(pa.array(texts))
    )
    reference = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == expected


def test_token_boundaries_are_correct_for_all_utf8_widths():
    code_points = [
        *range(0x900),
        *range(0x1600, 0x1700),
        *range(0x2000, 0x2100),
        0x3000,
        0x4000,
        0xFEFF,
        0x1F600,
        0x20000,
    ]
    texts = [
        f"{char} a{char}. {char}  {char}{char} ,{char}"
        for char in map(chr, code_points)
    ]
    ids, _ = CachedTokenizer(tokenizer_file(TOKENIZER_FILE)).encode(
        Texts.of(pa.array(texts))
    )
    reference = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILE)))
    assert ids.tolist() == [
        id_
        for text in texts
        for id_ in reference.encode(text, add_special_tokens=False).ids
    ]


def test_token_files_store_all_documents_in_order(spark, folder):
    rows = (
        make_overlapping_texts(1, 60, 100)
        + make_edge_case_rows()
        + [(500, "a long text, " * 90_000), (501, "after it")]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    tokenizer_path = tokenizer_file(TOKENIZER_FILE)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs, CachedTokenizer(tokenizer_path), folder, segment_tokens=1000
        )
    # Simulate a partial file left behind by a failed task.
    (folder / "lost.dac").write_text("half a file")

    reference = Tokenizer.from_file(str(tokenizer_path))
    expected = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    stored = to_sorted_tuples(read_token_files(folder), "start", "doc_id", "ids")
    assert sorted((row[1:] for row in stored), key=repr) == sorted(expected, key=repr)
    assert [row[1] for row in stored] == sorted(
        (row[0] for row in rows), key=lambda id_: (id_ is None, id_ or 0)
    )
    assert [row[0] for row in stored] == np.cumsum(
        [0, *(len(row[2]) for row in stored)]
    )[:-1].tolist()
    files = to_sorted_tuples(read_manifest(folder), "file")
    assert len(files) > len(set(files)) > 1

    tokens = [token for row in stored for token in row[2]]
    positions = [0, len(tokens) - 1, *random.Random(1).sample(range(len(tokens)), 500)]
    positions_df = spark.createDataFrame(
        pa.table({"position": [*positions, -1, None, len(tokens)]})
    )
    assert to_sorted_tuples(lookup_tokens(folder, positions_df)) == [
        (i, tokens[i]) for i in sorted(set(positions))
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, CachedTokenizer(tokenizer_path), folder)


def test_empty_input(spark, folder):
    write_token_files(
        documents(spark, []), CachedTokenizer(tokenizer_file(TOKENIZER_FILE)), folder
    )
    assert records(read_token_files(folder)) == []
