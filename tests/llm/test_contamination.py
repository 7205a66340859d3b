import random
import re

import pytest

from civitas.llm.contamination import mark_contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items, window=13):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        parts = _words(item)
        if item_id is None or not parts:
            continue
        n = min(window, len(parts))
        for i in range(len(parts) - n + 1):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == parts[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(item_id)
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.fixture(scope="module")
def made_up():
    """Random words of a small alphabet, with planted passages and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abÉ9") for _ in range(rng.randint(1, 3)))
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 7, 12, 13, 14, 30])))) for i in range(2, 30)]
    items += [(40, items[5][1]), (None, "aa bb"), (41, None), (42, "  ,. "), (10, items[8][1]), (10, items[8][1])]
    docs = []
    for i in range(120):
        parts = [word() for _ in range(rng.choice([0, 1, 12, 13, 60, 200]))]
        for _ in range(rng.choice([0, 1, 3])):
            source = rng.choice(items)[1] or ""
            cut = source.split(" ")[rng.randint(0, 2):]
            at = rng.randint(0, len(parts))
            parts[at:at] = cut
        docs.append((i, rng.choice([" ", "\n", ", "]).join(parts).upper().replace("É", rng.choice("Éé")), i))
    docs += [(500, None, 1), (501, "", 1), (None, docs[3][1], 1), (7, docs[7][1], 2)]
    docs.append((502, " ".join([items[6][1]] * 400), 3))
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 25, 900])
def test_marks_equal_brute_force(spark, made_up, block_bytes):
    docs, items = made_up
    got = mark_contamination(spark, spark.createDataFrame(docs, "doc_id long, text string, hit_bits int").repartition(3),
                             spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert set(got.columns) == {"doc_id", "text", "hit_bits", "n_words", "item_ids", "n_hit", "contaminated"}
    rows = got.collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == _expected(r.text, items), r


def test_empty_tables(spark, made_up):
    docs, items = made_up
    docs = spark.createDataFrame(docs, "doc_id long, text string, k long")
    items = spark.createDataFrame(items, "item_id long, text string")
    assert mark_contamination(spark, docs.limit(0), items).count() == 0
    assert mark_contamination(spark, docs, items.limit(0)).where("contaminated OR n_hit > 0").count() == 0


def test_texts_of_one_repeated_word_need_little_memory():
    """A million equal words beside an item of a thousand, as in tables of zeros."""
    import tracemalloc

    from civitas.llm.contamination import Index, find_hits, texts_to_words

    index = Index.build([(7, b"0 " * 1000), (8, b"0 0 0"), (9, b"1 " * 13)], 13)
    words, bounds = texts_to_words([b"0 " * 1_000_000, b"1 " * 12])
    tracemalloc.start()
    hit, pairs = find_hits(index, words, bounds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert hit.sum() == 1_000_000 and pairs.tolist() == [[0, 0], [0, 1]]
    assert peak < 500e6
