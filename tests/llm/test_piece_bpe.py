"""Piece encoding against the sentencepiece library, spans included, with its own and with a replaced character map."""

import os
import random
from hashlib import sha256

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from wxlake.llm import piecebpe, queries

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   ", "a", "  the  sky ", "▁", "a▁ b▁▁", "🙂🙂 the͸\n\tx", "ＡＢＣ ｶﾞ ① ﬁne", "été ¨ x", "　a　　b ",
       "long" * 3000, "天気予報は晴れ" * 200, " " * 70 + "x" + " " * 35, "<0x41> <s> </s> <unk>", "a\x00b\x01c", "don't stop", "​x \x7f \x01",
       "\x01 a", " ¨"]


def made_up(seed, count=300):
    rnd = random.Random(seed)
    letters = "aeinrst THE   ▁éßñ漢字かな🙂́̈ＡﬁⅣ½　\n.,'0123"
    return ["".join(rnd.choices(letters, k=rnd.randint(1, 80))) for _ in range(count)]


def variants():
    with open(MODEL, "rb") as file:
        content = file.read()
    yield "own", content
    for squeeze, prefix in ((True, True), (False, True), (False, False), (True, False)):
        model = model_format.ModelProto.FromString(content)
        rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        model.normalizer_spec.CopyFrom(model_format.ModelProto.FromString(rules).normalizer_spec)
        model.normalizer_spec.remove_extra_whitespaces, model.normalizer_spec.add_dummy_prefix = squeeze, prefix
        yield f"mapped-{squeeze}-{prefix}", model.SerializeToString()


@pytest.mark.parametrize("content", [pytest.param(c, id=name) for name, c in variants()])
def test_pieces_and_spans_equal_the_library(content):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=content), piecebpe.PieceBpe(content)
    for text in ODD + made_up(1):
        want = library.encode(text, return_type="proto").pieces
        ids, starts, ends = own.encode(text)
        assert ids == [p.id for p in want], text
        assert list(zip(starts.tolist(), ends.tolist())) == [(p.begin, p.end) for p in want], text
        assert own.decode(ids) == library.decode(ids), text


def test_decoding_broken_bytes():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    own = piecebpe.PieceBpe(library.serialized_model_proto())
    rnd = random.Random(2)
    for _ in range(200):
        ids = [rnd.choice([rnd.randrange(3, 259), rnd.randrange(259, 32000)]) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids), ids


def test_documents(spark, scratch):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(3, ODD[3], "y"), (None, "the sky", None), (50, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids_sha256 string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "")
        want.append((str(doc_id), len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     sha256(library.decode(ids).encode()).hexdigest()))
    got = queries.piece_bpe_digests(spark, scratch)
    assert got.columns[:4] == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted((str(r[0]), *r[1:4]) for r in got.collect()) == sorted(want)

    pieces = piecebpe.encode_with_spans(docs, piecebpe.PieceFile(spark, MODEL)).where("doc_id = 7").first()
    assert [p.id for p in pieces.pieces] == library.encode(ODD[7])
    assert b"".join(ODD[7].encode()[p.start:p.end] for p in pieces.pieces) == ODD[7].encode()
    with pytest.raises(ValueError):
        piecebpe.encode_with_spans(docs, piecebpe.PieceFile(spark, MODEL), "text")
    assert piecebpe.piece_digests(docs.limit(0), piecebpe.PieceFile(spark, MODEL)).count() == 0
