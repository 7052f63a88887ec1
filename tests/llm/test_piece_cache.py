"""Spans that come back are not encoded again, and those kept take little memory."""

import tracemalloc

import sentencepiece

from tidecast.llm import pieces


def test_spans_of_a_large_vocabulary_are_encoded_once():
    machine = pieces.Transducer.compile(pieces.read_model(pieces.model_path()))
    encode, met = machine._span_ids, []
    machine._span_ids = lambda span: met.append(span) or encode(span)
    text = " ".join(f"w{k}" for k in range(100_000))
    first = machine.encode(text)
    assert (machine.encode(text) == first).all()
    assert len(met) == len(set(met)) == 100_000


def test_a_word_is_encoded_once_whatever_punctuation_follows():
    machine = pieces.Transducer.compile(pieces.read_model(pieces.model_path()))
    encode, met = machine._span_ids, []
    machine._span_ids = lambda span: met.append(span) or encode(span)
    # Made up for the test; some pieces join a superscript or a curly quote to punctuation.
    text = "tide tide, tide. tide!? (tide) tide_x m². m², a”. é; 字.\n.tide  , tide"
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    assert machine.encode(text).tolist() == library.encode(text)
    assert met.count(" tide") == 1
    assert not {" tide,", " tide.", " tide!?"} & set(met)


def test_kept_spans_take_little_memory():
    machine = pieces.Transducer.compile(pieces.read_model(pieces.model_path()))
    machine._span_ids = lambda span: span.encode("utf-16")
    tracemalloc.start()
    try:
        for start in range(0, 260_000, 1000):
            machine.encode(" ".join(f"w{k}" for k in range(start, start + 1000)))
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 35_000_000
