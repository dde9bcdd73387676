import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recordfold.llm.packing import Limits, Packer, pack_examples
from recordfold.llm.token_ids import TokenEncoder


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Invented texts with contractions, special tokens and characters that change in lower case.
TEXTS = [
    "It's a TEST, isn't it? We'll see.", "", None, " ", "a  b", "x'", "''s 'small 's", "aaaaaa aaa'll",
    "<|endoftext|>x <|startoftext|> a<|b", "<|ENDOFTEXT|>", "İstanbul ΣΑΣ", "中文 é é ́x", "x\x85y\x1cz\x0b", "ß ẞ ½ ² 12 ×÷",
]


def test_encoder_equals_the_library(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder, library = TokenEncoder(file.read()), Tokenizer.from_file(tokenizer_file)
    draw = random.Random(0)
    letters = " abcdehtTslvrm'.,1é\n½中ªº×÷²µ¿<|"
    texts = TEXTS + ["".join(draw.choices(letters, k=draw.choice([3, 60]))) for _ in range(1500)]
    flat, bounds = encoder.encode(pa.array(texts, pa.string()))
    for text, first, last in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert flat[first:last].tolist() == library.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("fill", [True, False])
def test_packer_keeps_every_limit_and_every_token(fill):
    draw = np.random.default_rng(0)
    for _ in range(40):
        limits = Limits(64, int(draw.integers(1, 9)), int(draw.integers(1, 65)))
        sizes = draw.integers(1, 150, int(draw.integers(0, 60)))
        loss = np.minimum(sizes, draw.integers(1, 100, len(sizes)))
        bounds, half, packer = np.append(0, np.cumsum(sizes)), len(sizes) // 2, Packer(limits, fill)
        sequences = []
        for part in (range(half), range(half, len(sizes))):
            edges = bounds[part.start : part.stop + 1]
            flat = np.arange(edges[0], edges[-1], dtype=np.uint32)
            sequences += packer.add(list(part), flat, edges - edges[0], loss[part.start : part.stop])
        sequences += packer.close()
        seen = []
        for pieces in sequences:
            length = sum(len(piece.ids) for piece in pieces)
            assert length <= limits.tokens and len(pieces) <= limits.segments
            assert sum(piece.loss for piece in pieces) <= limits.loss_tokens
            if fill:
                assert length & (length - 1) == 0
            for piece in pieces:
                first, size = bounds[piece.example] + piece.start, len(piece.ids)
                assert piece.ids.tolist() == list(range(first, first + size))
                quiet = sizes[piece.example] - loss[piece.example]
                assert piece.loss == max(0, min(size, piece.start + size - quiet))
                if not fill and sizes[piece.example] <= 64 and loss[piece.example] <= limits.loss_tokens:
                    assert size == sizes[piece.example]
                seen += piece.ids.tolist()
        assert sorted(seen) == list(range(bounds[-1]))


def test_packed_documents_give_their_tokens_back(spark, tokenizer_file):
    texts = [*TEXTS, "word " * 5000, *["same text"] * 30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, length string")
    library = Tokenizer.from_file(tokenizer_file)
    pieces = pack_examples(docs, tokenizer_file, Limits(tokens=256)).collect()
    digests = {(p.sequence_id, p.offset): p for p in pack_examples(docs, tokenizer_file, Limits(tokens=256), digest=True).collect()}
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert piece.length == len(piece.ids)
        raw = np.array(piece.ids, dtype="<u4").tobytes()
        assert digests[piece.sequence_id, piece.offset].ids_crc32 == crc32(raw)
        of_doc[piece.doc_id].append(piece)
        of_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for i, text in enumerate(texts):
        ids = []
        for piece in sorted(of_doc[i], key=lambda p: p.start):
            assert piece.start == len(ids)
            ids += piece.ids
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {piece.doc_tokens for piece in of_doc[i]} == {len(ids)}
    for parts in of_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_prompts_bear_no_loss(spark, tokenizer_file):
    rows = [(1, "What is it?", "A cat."), (2, None, "Yes"), (3, "Say nothing.", None)]
    examples = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    library = Tokenizer.from_file(tokenizer_file)
    got = {p.doc_id: p for p in pack_examples(examples, tokenizer_file, Limits(64, 8, 32), fill=False).collect()}
    for doc_id, prompt, text in rows:
        asked, told = (library.encode(t or "", add_special_tokens=False).ids for t in (prompt, text))
        assert got[doc_id].ids == [*asked, *told, 1]
        assert got[doc_id].loss_tokens == len(told) + 1


def test_no_documents(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_examples(docs, tokenizer_file).collect() == []
