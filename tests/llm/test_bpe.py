import base64
import os
import random
import sys
from itertools import product
from pathlib import Path
from unicodedata import category

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from tallyhouse.llm.jobs import VOCABULARY_FILE
from tests.llm.corpus import make_edge_case_rows, prose, table


def make_reference_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    return make_reference_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.text() | st.text(" \n\t'sa1.é"))
def test_arbitrary_text_matches_tiktoken_and_round_trips(tokenizer, library, text):
    ids = tokenizer.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert tokenizer.decode(ids) == text.encode()


def test_splitting_matches_tiktoken_for_all_assigned_characters(tokenizer, library):
    characters = map(chr, range(sys.maxunicode + 1))
    text = "".join(
        f"{c}'s\n" for c in characters if category(c) not in ("Cn", "Co", "Cs")
    )
    assert tokenizer.encode(text).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize(
    "text",
    [
        "a" * 30_001,
        "=" * 9_999 + " " * 999 + "x",
        "".join(prose(1, 4000).split()).replace(".", ""),
        prose(2, 40_000).replace(". ", ".  \n\n "),
        "<|endoftext|>",
    ],
    ids=["letter", "signs", "unbroken", "long", "special"],
)
def test_long_inputs_match_tiktoken_and_round_trip(tokenizer, library, text):
    assert tokenizer.encode(text).tolist() == library.encode_ordinary(text)
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


@pytest.mark.parametrize("seed", range(20))
def test_boundary_merges_match_tiktoken_with_arbitrary_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token) for size in range(2, 7) for token in product(b"ab", repeat=size)
    ]
    vocabulary = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 80)
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    text = " ".join("".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60))
    assert Tokenizer(ranks).encode(text).tolist() == make_reference_encoding(
        ranks
    ).encode_ordinary(text)


def test_documents_round_trip(spark, tokenizer, library):
    encoded = encode_documents(table(spark, make_edge_case_rows()), tokenizer)
    for row in decode_documents(encoded, tokenizer).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        Tokenizer({b"a": 0})
