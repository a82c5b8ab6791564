import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from loxlake.llm.packing import binary_pieces, pack_documents


def test_pieces_restore_each_document(spark):
    texts = ["Hello world", None, "", "a b  c\n" * 2000, "<|endoftext|> x", "Hello world", "a" + " \n" * 400_000 + "b", "x" * 200_000,
             "Größe\u00a0１２ \u2028日本語 \U0001f600\x1c don't"]
    rows = spark.createDataFrame([(i, x, "extra") for i, x in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = pack_documents(rows, longest=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        own = sorted((x for x in pieces if x.doc_id == i), key=lambda x: x.start)
        ids = np.frombuffer(b"".join(bytes(x.ids) for x in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x.start for x in own] == np.cumsum([0, *(x.length for x in own)])[:-1].tolist()
        assert {x.doc_tokens for x in own} == {len(ids)}
    assert all(x.length & x.length - 1 == 0 and x.length <= 256 for x in pieces)
    assert len({x.sequence_id for x in pieces}) == len(pieces)
    assert pack_documents(rows.limit(0)).collect() == []


def test_piece_lengths():
    assert list(binary_pieces(11, 4)) == [(0, 4), (4, 4), (8, 2), (10, 1)]
    assert list(binary_pieces(0, 4)) == []
    with pytest.raises(ValueError):
        pack_documents(None, longest=1000)
