"""Order-preserving packing: ids against the whole-text tokenizer, cuts against a plain search, pieces against the texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hourglass.llm.cut_packing import Costs, choose_cuts, cut_places, pack_in_order
from hourglass.llm.tokens import SpacelessEncoder, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return read_vocabulary(name="word_bpe_49k.json")


@pytest.fixture(scope="module")
def whole(vocabulary) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_cached_words_give_the_ids_of_the_whole_text(vocabulary, whole):
    draw = random.Random(5)
    texts = ["".join(draw.choices("abéÉ1日ñΣσİ .,'’\n\t%!stTLl　\xa0\x85\x0b\x1ć", k=draw.randint(0, 20))) for _ in range(20_000)]
    texts += ["it's we'll <|endoftext|> DON'T", "", None]
    for text, ids in zip(texts, SpacelessEncoder(vocabulary).encode(pa.array(texts)), strict=True):
        assert ids == np.array(whole.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def padding(length: int, capacity: int) -> int:
    return 0 if length & (length - 1) == 0 else capacity - length


def test_cuts_cost_as_little_as_a_search_over_all_of_them():
    draw = random.Random(1)
    for _ in range(300):
        capacity, n = draw.choice([4, 7, 16, 20]), draw.randint(1, 25)
        places = np.cumsum([0, *(draw.randint(1, min(capacity, 6)) for _ in range(n))]).tolist()
        prices, best = [0, *(draw.choice([0, 1, 3]) for _ in range(n))], [0.0]
        for end in range(1, n + 1):
            best.append(min(best[start] + padding(places[end] - places[start], capacity) + prices[end] + 0.5
                            for start in range(end) if places[end] - places[start] <= capacity))
        cuts = choose_cuts(np.array(places), np.array(prices, float), capacity, 0.5).tolist()
        assert (cuts[0], cuts[-1]) == (0, places[-1])
        assert best[-1] == sum(padding(b - a, capacity) + prices[places.index(b)] + 0.5 for a, b in zip(cuts, cuts[1:]))


def test_a_stream_without_sentences_can_still_be_cut():
    places, prices = cut_places(np.zeros(300, np.uint32), np.array([300]), np.zeros(1, bool), Costs())
    assert places.tolist() == [0, 64, 128, 192, 256, 300] and prices[0] == prices[-1] == 0 < prices[1:-1].min()


def test_every_token_lies_in_one_piece_and_little_is_padded(spark, vocabulary, whole):
    draw = random.Random(2)
    # Invented texts: prose with sentences, one very long text, one without sentence ends, and nothing at all.
    texts = [" ".join("".join(draw.choices("abcde", k=4)) + draw.choice(["", "", "", "."]) for _ in range(draw.randint(1, 300))) for _ in range(200)]
    texts += [" ".join(texts) * 8, "word " * 5000, "", None, texts[0], texts[0]]
    docs = spark.createDataFrame([(n, text, 1, 2) for n, text in enumerate(texts)] + [(None, "no id", 1, 2)],
                                 "doc_id long, text string, length int, offset int").coalesce(1)
    pieces = pack_in_order(docs, vocabulary, capacity=256, with_ids=True).toPandas()
    for doc_id, found in pieces.groupby("doc_id", dropna=False):
        text = "no id" if np.isnan(doc_id) else texts[int(doc_id)] or ""
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 1], "<u4")
        found = found.sort_values("start")
        assert found.start.tolist() == [0, *found.length.cumsum()[:-1]] and set(found.doc_tokens) == {len(ids)}
        assert np.concatenate(found.ids.tolist()).tolist() == ids.tolist()
        assert found.ids_crc32.tolist() == [zlib.crc32(ids[a:a + n]) for a, n in zip(found.start, found.length)]
    lengths = []
    for _, found in pieces.groupby("sequence_id"):
        assert found.offset.tolist() == [0, *found.length.cumsum()[:-1]]
        lengths.append(found.length.sum())
    assert max(lengths) <= 256 and sum(padding(n, 256) for n in lengths) < 0.03 * sum(lengths)
    # The rows keep their order.
    assert pieces.doc_id.dropna().is_monotonic_increasing
    assert pack_in_order(docs.limit(0), vocabulary).count() == 0
