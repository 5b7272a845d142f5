import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tablevec.llm import pieces
from tablevec.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from tablevec.llm.pieces import Decoder, Encoder, decode_texts, encode_texts
from tablevec.llm.queries import read_piece_model
from tests.llm.corpora import make_documents_df, with_conflicting_columns

FRAGMENTS = [*"  abc-.\n\0▁é漢🫠", "the", "<s>", "<0x41>"]
# Full- and half-width forms, ligatures, accents, Hangul jamo and whitespace that normalization changes.
UNNORMALIZED_CHARS = [
    *"ａｶﾞﬁ½²´\u0301\u0302\u0323\u1100\u1161\u11a8\ufe0f\u200b\xa0\r\t\x01"
]


def random_texts(count, fragments=FRAGMENTS):
    rng = random.Random(0)
    return [
        "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 2, 3, 19])
            for _ in range(i % 12)
        )
        for i in range(count)
    ]


def make_unigram_model(byte_fallback):
    """Build a serialized unigram model with a few hand-picked pieces and random scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(0)
    vocab = [*"▁abc<theé", "ab", "bc", "abc", "▁a", "▁ab", "ca", "▁the"]
    entries = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    entries += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    entries += [(piece, rng.uniform(-9, -2), NORMAL) for piece in [*vocab, *"0x41>"]]
    body = b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for text, score, piece_type in entries
    )
    return (
        body
        + encode_field(2, b"\x98\x02" + bytes([byte_fallback]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@pytest.fixture(scope="module")
def model():
    return read_piece_model()


def test_token_ids_match_sentencepiece_and_round_trip(spark, model):
    rows = [*enumerate(random_texts(3000)), (None, None), (1, "twice"), (1, "twice")]
    rows.append((2, "A long text, with 1 number. " * 50_000))
    encoded_df = encode_texts(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    decoded_rows = decode_texts(
        encoded_df.withColumnRenamed("text", "original"), model
    ).collect()
    reference = SentencePieceProcessor(model_proto=model)
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        text = row.original or ""
        assert row.token_ids == reference.encode(text)
        assert (row.n_tokens, row.parity) == (len(row.token_ids), True)
        assert (row.text, row.round_trip) == (text.replace("▁", " "), "▁" not in text)


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_model_matches_sentencepiece(byte_fallback):
    serialized = make_unigram_model(byte_fallback)
    texts = random_texts(3000)
    reference = SentencePieceProcessor(model_proto=serialized)
    ids, parity = Encoder(serialized).encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert parity.all()
    expected = [reference.decode(row) for row in ids.to_pylist()]
    assert Decoder(PieceModel.parse(serialized)).decode(ids).to_pylist() == expected


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
def test_normalization_rules_match_sentencepiece(rule, squeeze):
    normalizer = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeeze,
    )
    serialized = (
        make_unigram_model(byte_fallback=True) + normalizer.serialized_model_proto()
    )
    texts = ["e", "\u0301", "\x01", *random_texts(3000, FRAGMENTS + UNNORMALIZED_CHARS)]
    ids, parity = Encoder(serialized).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=serialized).encode(
        texts
    )
    assert parity.all()


def test_parity_flags_normalization_mismatch(monkeypatch):
    monkeypatch.setattr(PieceModel, "normalize", lambda model, texts: texts)
    parity = Encoder(make_unigram_model(byte_fallback=True)).encode(
        pa.array([" a b", " a  b"])
    )[1]
    assert parity.tolist() == [True, False]


def test_word_cache_eviction_does_not_change_token_ids(model, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 500)
    encoder = Encoder(model)
    reference = SentencePieceProcessor(model_proto=model)
    for text in random_texts(300):
        assert encoder.encode(pa.array([text]))[0].to_pylist() == [
            reference.encode(text)
        ]


def test_parity_flags_encoding_mismatch(model, monkeypatch):
    monkeypatch.setattr(pieces, "without_normalizer", lambda serialized: serialized)
    assert Encoder(model).encode(pa.array(["word", ""]))[1].tolist() == [False, True]


def test_decoding_arbitrary_ids_matches_sentencepiece(model):
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_proto=model)
    id_lists = [
        [rng.randrange(rng.choice([3, 260, 32000])) for _ in range(n % 7)]
        for n in range(2000)
    ]
    decoder = Decoder(PieceModel.parse(model))
    assert decoder.decode(pa.array(id_lists)).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]
    assert decoder.decode(pa.array([None, [None], [-1, 32000]])).to_pylist() == [
        "",
        " ⁇ ",
        " ⁇ " * 2,
    ]


def test_rejects_truncated_model_file(model):
    with pytest.raises(ValueError, match="damaged"):
        PieceModel.parse(model[:1000])
