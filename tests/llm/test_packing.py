"""Packing of texts made up for the test: nothing is lost, and every limit holds."""

import numpy as np
import pytest

from landlens.llm.packing import Item, Limits, Packer, packed

TEXTS = ["Hello, world! It's   fine...", None, "", "a", "ÉCOLE école École ΣΑΣ 12,5 m²", "x" * 5_000, "<|endoftext|> <|ENDOFTEXT|>", "one.Two?! three,\nfour\tfive "]


@pytest.fixture(scope="module")
def tokenizer():
    from landlens.llm.queries import word_tokenizer

    return word_tokenizer()


def checked(rows, limits, prompts=None):
    """Pieces by document, after a look at every sequence."""
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
        documents.setdefault(r.doc_id, []).append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces]).tolist()
        assert [r.offset for r in pieces] == [0, *ends[:-1]]
        assert ends[-1] == limits.tokens or ends[-1] < limits.tokens and ends[-1].bit_count() == 1
        assert len(pieces) <= limits.segments
        loss = sum(r.start + r.length - max(r.start, min((prompts or {}).get(r.doc_id, 0), r.start + r.length)) for r in pieces)
        assert loss <= limits.loss_tokens
    return {k: sorted(v, key=lambda r: r.start) for k, v in documents.items()}


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 64), Limits(100, 5, 40)])
def test_every_id_lies_in_one_piece(spark, tokenizer, limits):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    texts = TEXTS * 3 + [f"word{k} " * (k % 97) for k in range(300)]
    table = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    found = checked(packed(table, tokenizer, limits).collect(), limits)
    for k, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.ids for r in found[k]), dtype="<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r.doc_tokens for r in found[k]} == {len(ids)}


def test_prompts_bear_no_loss(spark, tokenizer):
    rows = [(k, "please answer " * (k % 50), "yes it is so " * (k % 30)) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    limits = Limits(128, 8, 48)
    found = packed(table, tokenizer, limits, prompt="prompt").collect()
    documents = checked(found, limits, {k: 2 * (k % 50) for k in range(200)})
    assert len(documents) == 200
    assert packed(table.limit(0), tokenizer).count() == 0


def test_the_item_that_suits_the_room_goes_first():
    packer = Packer(Limits(100, 10, 50))
    for doc_id, (prompt, length) in enumerate([(0, 30), (60, 80), (10, 20), (0, 45)]):
        packer.add(Item(doc_id, np.zeros(length, dtype="<u4"), prompt, 0, length))
    # The last suits an empty sequence best. What is left then holds no other whole, and most of the long prompt.
    assert [(i.doc_id, i.start, i.end) for i in packer.next_sequence()] == [(3, 0, 45), (1, 0, 55)]
    assert packer.tokens == 30 + 25 + 20
