"""Operators on documents against brute-force versions and defined edge cases."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from wearcast.llm import decontaminate, lines, minhash, mixing, pii, substrings
from wearcast.llm.components import connected_components
from wearcast.llm.near import similar_groups
from wearcast.llm.scratch import Scratch
from wearcast.llm.words import char_shingles, fingerprint_lists

SCHEMA = "doc_id long, text string, source string, id string, band int, n_words string"


def made_up_texts(seed: int, n: int) -> list[str]:
    """Random prose with exact copies, edited copies and shared passages."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(300)]
    texts = []
    for _ in range(n):
        kind = draw.random()
        if texts and kind < 0.15:
            texts.append(draw.choice(texts))
        elif texts and kind < 0.4:
            copy = draw.choice(texts).split(" ")
            copy[draw.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(draw.choice(words) + draw.choice(["", "", "", "\n"]) for _ in range(draw.randint(1, 120))))
    return texts


def table(spark, texts, first_id=0):
    rows = [(first_id + k, t, f"s{k % 3}", "x", 1, "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, and repeated rows."""
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None), (None, None), (3, ""), (4, " \n\t"), (5, "long word " * 30_000), (6, "x" * 200_000)]
    return spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], SCHEMA)


def components(items, linked):
    root = {i: i for i in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(items, 2):
        if linked(a, b):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in items}


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 90), (90, 200)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark)).collect()
    assert {r.id: r.root for r in found} == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)} | {90: 90, 200: 90}


def test_crowded_bucket_loses_no_link(spark):
    """A chain in one bucket in which only neighbours are similar."""
    items = {k: list(range(k, k + 20)) for k in range(0, 60, 2)}
    signed = spark.createDataFrame([(k, [5]) for k in items], "id long, bands array<long>")
    features = spark.createDataFrame(list(items.items()), "id long, shingles array<int>")
    found = similar_groups(signed, lambda ids: features.join(ids, "id"), 0.8, Scratch(spark), block=7)
    assert {r.id: r.root for r in found.collect()} == {k: 0 for k in items}
    texts = [(k, "".join(chr(33 + x) for x in places)) for k, places in items.items()]
    texts = spark.createDataFrame(texts, "id long, line string")
    letters = lambda column: fingerprint_lists(*char_shingles(column, 1), len(column))
    found = similar_groups(signed, lambda ids: texts.join(ids, "id"), 0.8, Scratch(spark), letters, block=7)
    assert {r.id: r.root for r in found.collect()} == {k: 0 for k in items}


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts(2, 120)

    def shingles(t):
        w = t.split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}

    sets = [shingles(t) for t in texts]
    alike = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    expected = components(range(len(texts)), alike)
    found = {r.doc_id: r.class_id for r in minhash.near_duplicates(table(spark, texts)).collect()}
    assert found == expected
    kept = minhash.drop_near_duplicates(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = minhash.near_duplicates(odd_docs).collect()
    assert len(rows) == 9
    assert sorted(r.n_copies for r in rows) == [1, 1, 1, 3, 3, 3, 3, 3, 3]
    assert minhash.drop_near_duplicates(odd_docs).count() == 5


def test_signature_estimates_probability_jaccard():
    draw = np.random.default_rng(4)
    hashes = draw.integers(0, 2**63, 60, np.uint64)
    weights = draw.uniform(0.5, 5, (2, 60))
    weights[0, 45:] = weights[1, :15] = 0
    a, b = (minhash.signatures(hashes[w > 0], np.zeros((w > 0).sum(), int), w[w > 0], 1, 20_000)[0] for w in weights)
    both = np.flatnonzero((weights > 0).all(axis=0))
    exact = sum(1 / np.maximum(weights[0] / weights[0, i], weights[1] / weights[1, i]).sum() for i in both)
    assert abs((a == b).mean() - exact) < 0.02


def test_similar_sets_with_other_repeats_share_a_band():
    draw, missed = np.random.default_rng(3), 0
    for _ in range(400):
        # 80 of 100 shingles are shared, and 16 of these stand ten times in the first text only.
        hashes = draw.integers(1, 2**63, 100, np.uint64)
        first, second = hashes[:90], np.concatenate([hashes[:80], hashes[90:]])
        weights = np.concatenate([np.full(16, 1 + np.log(10)), np.ones(164)])
        text = np.repeat([0, 1], 90)
        signature = minhash.signatures(np.concatenate([first, second]), text, weights, 2, minhash.BANDS * minhash.ROWS)
        bands = minhash.band_hashes(signature, minhash.BANDS)
        missed += not (bands[0] == bands[1]).any()
    assert missed <= 12


def test_repeated_passages_match_brute_force(spark, odd_docs):
    texts = made_up_texts(3, 90) + ["be " * 50, "be " * 30]
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        words = text.split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        expected[k] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    for bits, common in ((substrings.FILTER_BITS, substrings.COMMON), (6, 3), (substrings.FILTER_BITS, 4)):
        rows = substrings.remove_repeated_passages(table(spark, texts), filter_bits=bits, common=common).collect()
        assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in rows} == expected
    odd = substrings.remove_repeated_passages(odd_docs).collect()
    assert sorted(r.n_words for r in odd) == [0, 0, 0, 0, 1, 3, 3, 3, 60_000]
    assert max(r.n_removed for r in odd) == 60_000 - 2


def test_similar_lines_keep_the_first(spark, odd_docs):
    text = "the quick brown fox jumps over the lazy dog and runs away from the farm"
    docs = table(spark, [f"{text}\nfirst line of all", f"other words entirely\n\n{text.replace('quick', 'quack')}", text])
    rows = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in lines.drop_similar_lines(docs).collect()}
    assert rows == {0: (f"{text}\nfirst line of all", 2, 0), 1: ("other words entirely\n", 3, 1), 2: ("", 1, 1)}
    odd = lines.drop_similar_lines(odd_docs).collect()
    assert len(odd) == 9 and sum(r.text is None for r in odd) == 2
    assert sorted(r.text for r in odd if r.doc_id == 1) == ["a b c", "a b c"]


def test_edited_benchmark_items_are_found(spark, odd_docs):
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefghijkl") for _ in range(5)) for _ in range(2000)]
    items = [" ".join(draw.choices(words, k=40)) for _ in range(5)]
    edited = items[1].split()
    for at in range(0, 40, 7):
        edited[at] = "other"
    pad = lambda: " ".join(draw.choices(words, k=80))
    docs = table(spark, [pad(), f"{pad()} {items[0].upper()}. {pad()}", f"{pad()} {' '.join(edited)} {pad()}", pad(), items[2][:60]])
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(7, None), (8, "a"), (9, "")], "item_id long, text string")
    for limit in (decontaminate.ITEM_WORDS, 60):
        found = decontaminate.benchmark_copies(docs, benchmark, item_words=limit).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [0, 3, 4]
    assert decontaminate.drop_contaminated(odd_docs, benchmark).count() == 9


def test_edited_copies_beside_exact_ones_are_found(spark):
    draw = random.Random(6)
    item = ["".join(draw.choice("abcdefghijkl") for _ in range(5)) for _ in range(40)]
    # Every fifth word is replaced for the test; the exact copies have the triples that this breaks.
    edited = " ".join("other" if k % 5 == 2 else word for k, word in enumerate(item))
    docs = table(spark, [" ".join(item), edited, "before " + " ".join(item), "none of it"])
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontaminate.benchmark_copies(docs, benchmark).collect()}
    assert found == {0: 1.0, 1: 0.7, 2: 1.0}


def test_common_phrases_are_no_seeds_and_repeated_edits_stay_found(spark):
    draw = random.Random(8)
    item = ["".join(draw.choice("abcdefghijkl") for _ in range(5)) for _ in range(36)] + "at the end of the day".split()
    # Made-up leaks: one edit of the item in 40 documents makes the triples that it kept common.
    edited = " ".join("other" if k % 4 == 3 else word for k, word in enumerate(item))
    texts = pa.array([" ".join(item), *[f"{k} {edited}" for k in range(40)], *[f"{k} says at the end of the day {k}" for k in range(60)], None, ""])
    items, part = decontaminate.Items([0], pa.array([" ".join(item)])), pa.RecordBatch.from_arrays([texts], ["text"])
    counts = decontaminate.triple_counts(part, items)
    assert sorted(counts) == [0] * 36 + [60] * 4
    items.keep_rare(counts)
    assert len(items.seed) == 36 and items.place.max() == 35
    found = decontaminate.benchmark_copies(table(spark, texts.to_pylist()), spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [*range(41)]


def test_capitalised_copies_with_accents_are_found(spark):
    items = ["été où élève à Noël reçoit", "größe straße süß weiß über fußball", "привет это новый тест для всех"]
    docs = table(spark, [item.upper() for item in items])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.benchmark_copies(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in found) == [(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0)]


def test_seeds_in_parts_find_the_same(monkeypatch):
    texts = pa.array(["a b c d e f g h", "c d e f x y z", "a b c d e f g h"])
    items, docs = decontaminate.Items([0, 1, 2], texts), pa.RecordBatch.from_arrays([texts], ["text"])
    whole = {tuple(row) for row in decontaminate._matches(docs, items, 0.5)}
    monkeypatch.setattr(decontaminate, "SHARED_SEEDS", 2)
    assert {tuple(row) for row in decontaminate._matches(docs, items, 0.5)} == whole
    assert {(0, 0), (0, 2), (1, 1), (2, 0), (2, 2)} <= {row[:2] for row in whole}


def test_alignment_score():
    a, b = np.array([[5, 6, 7, 8]], np.uint64), np.array([[9, 5, 6, 3, 7, 8, 1]], np.uint64)
    assert decontaminate.align(a, b)[0] == 7


def test_mix_meets_targets(spark, odd_docs):
    texts = ["w " * k for k in [5] * 300 + [1] * 3]
    docs = spark.createDataFrame([(k, t, "big" if k < 300 else None) for k, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs).collect()
    taken = {s: sum(r.taken for r in rows if r.source == s) for s in ("big", None)}
    # The small source stops at three times its three words.
    assert taken == {"big": 1494, None: 9}
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    copies = mixing.mixed_copies(mixing.mix_sources(docs)).collect()
    assert sum(len(r.text.split()) for r in copies) == 1503
    odd = mixing.mix_sources(odd_docs).collect()
    assert len(odd) == 9 and sum(r.taken for r in odd) == sum(r.size for r in odd)


def test_surrogates_keep_format_and_coreference(spark, odd_docs):
    # All persons and numbers here are made up for the test.
    texts = [
        "Write to Jo.Doe@mail.example.com or jo.doe@mail.example.com, call +1 (988) 555-2485 or 988-555-2485.",
        "Card 4111111111111111 of Frau Erika Muster, Mr. Muster and Ms Anna; host 10.0.0.1",
        "nothing here",
    ]
    rows = {r.doc_id: r for r in pii.replace_personal_data(table(spark, texts), "key").collect()}
    assert [rows[k].n_replaced for k in range(3)] == [4, 5, 0]
    first = rows[0].text.replace(",", " ").rstrip(".").split()
    assert first[2] == first[4] != "jo.doe@mail.example.com" and first[2].endswith(".example")
    assert first[6] == "+1" and "".join(filter(str.isdigit, "".join(first[7:9]))) == first[10].replace("-", "")
    second = rows[1].text.replace(",", "").replace(";", "").split()
    digits = [int(d) for d in second[1][::-1]]
    assert len(digits) == 16
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert second[3] == "Frau" and second[4].endswith("na") and second[5] == second[7] != "Muster"
    assert rows[2].text == texts[2]
    assert pii.replace_personal_data(odd_docs, "key").where("n_replaced = 0").count() == 9


def test_names_without_title(spark):
    # All persons here are made up for the test.
    texts = [
        "Erika wrote. Frau Erika Muster called. Muster said that MUSTER's Musterhaus is Frau Muster's.",
        "Muster and Erika have no title in this text, and Bo has none anywhere.",
        "Ms Anna-Lena Groß met Mr Anna; GROSS, Anna-Lena, Anna",
    ]
    rows = {r.doc_id: r for r in pii.replace_personal_data(table(spark, texts), "key").collect()}
    first, surname = rows[0].text.split()[3:5]
    assert {first, surname}.isdisjoint({"Erika", "Muster"})
    assert rows[0].text == f"{first} wrote. Frau {first} {surname} called. {surname} said that {surname}'s Musterhaus is Frau {surname}'s."
    assert rows[0].n_replaced == 5
    assert rows[1].text == f"{surname} and {first} have no title in this text, and Bo has none anywhere."
    _, double, family, _, _, single, *rest = rows[2].text.replace(";", "").replace(",", "").split()
    assert rest == [family, double, single] and {double, family, single}.isdisjoint({"Anna-Lena", "Groß", "Anna"})


def test_academic_titles_and_numbers_of_other_countries(spark):
    # Persons and numbers are made up for the test; the IBAN is the usual example.
    texts = [
        "Dr. Anna Schmidt and Frau Anna Schmidt, Prof. Dr. Weber",
        "+49 30 1234567; 06 12 34 56 78; +14155552671; DE89 3704 0044 0532 0130 00; GB82WEST12345698765432",
        "version 1.2.3.4, order 12 345 6789",
    ]
    rows = {r.doc_id: r for r in pii.replace_personal_data(table(spark, texts), "key").collect()}
    _, first, family, _, _, *again, _, _, weber = rows[0].text.replace(",", "").split()
    assert again == [first, family] and {first, family, weber}.isdisjoint({"Anna", "Schmidt", "Weber"}) and first.endswith("na")
    assert rows[0].n_replaced == 3 and rows[1].n_replaced == 5 and rows[2].text == texts[2]
    shape = lambda text: re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text))
    assert shape(rows[1].text) == shape(texts[1])
    for drawn, old in zip(rows[1].text.split("; "), texts[1].split("; "), strict=True):
        assert drawn != old
        if old[0] not in "+0":
            plain = drawn.replace(" ", "")
            assert plain[:2] == old[:2] and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_secrets_in_all_spellings(spark):
    # All secrets here are made up for the test.
    forms = ["password={}", 'token = "{}"', 'TOKEN = "{}"', 'token="{}"', "Password: {}.", "api_key = {}", "API-Key:'{}'", '{{"access_token": "{}"}}', "token == '{}'"]
    texts = [form.format("Geheim42x") for form in forms]
    rows = {r.doc_id: r for r in pii.replace_personal_data(table(spark, texts), "key").collect()}
    drawn = rows[0].text.removeprefix("password=")
    assert len(drawn) == 9 and drawn != "Geheim42x"
    assert [rows[k].text for k in range(len(forms))] == [form.format(drawn) for form in forms]


def test_short_and_masked_secrets(spark):
    # Made-up secrets: every digit is taken, one is not Latin, one has spaces, one is masked already.
    texts = [f"token: {k}" for k in range(10)] + ["Password: пароль", 'password = "two words"', "password: ****", 'token = ""']
    rows = {r.doc_id: r for r in pii.replace_personal_data(table(spark, texts), "key").collect()}
    assert [rows[k].n_replaced for k in range(14)] == [1] * 12 + [0, 0]
    assert len({rows[k].text for k in range(10)} - set(texts)) == 10
    assert not set("пароль") & set(rows[10].text) and "two" not in rows[11].text and "words" not in rows[11].text
    assert [rows[k].text for k in (12, 13)] == texts[12:]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        minhash.near_duplicates(empty),
        minhash.drop_near_duplicates(empty),
        lines.drop_similar_lines(empty),
        substrings.remove_repeated_passages(empty),
        decontaminate.benchmark_copies(empty, benchmark),
        mixing.mix_sources(empty),
        pii.replace_personal_data(empty, "key"),
    ):
        assert result.count() == 0
