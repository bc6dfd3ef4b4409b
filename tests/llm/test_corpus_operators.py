"""Corpus operators on small built tables, against brute force where SQL can't say it."""

import hashlib
import os
import random

import pytest

from lakeshift.llm import (importance_sampling, repeated_spans, source_mixing,
                           suffix_order, template_match, token_files, toxicity)
from lakeshift.llm.secret_filter import candidates, secrets

SCHEMA = "doc_id long, text string, lang string, source string, shard string, key string, row int"


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("ab cd ef gh ij kl mn op qr st".split()) + rng.choice("uvwxyz") for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = " ".join(words(1, 120))
    texts = [base, base, base.replace("a", "A"), base + " more", " ".join(words(2, 90)), None, "", " \n\t ", "one two", "one two",
             " ".join(words(3, 5000)), "Ünï\x00cödé " * 60]
    rows = [(i if i != 4 else None, t, "en" if i % 3 else None, "ab"[i % 2] if i % 5 else None, "x", "y", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0]], SCHEMA)  # with one row twice


def test_removed_spans_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    size, seen = repeated_spans.LENGTH, {}
    for _, raw in rows:
        for i in range(len(raw) - size + 1):
            seen[raw[i: i + size]] = seen.get(raw[i: i + size], 0) + 1
    expected = []
    for doc_id, raw in rows:
        gone = {j for i in range(len(raw) - size + 1) if seen[raw[i: i + size]] > 1 for j in range(i, i + size)}
        expected.append((doc_id, hashlib.sha256(bytes(b for j, b in enumerate(raw) if j not in gone)).hexdigest()))
    found = [(r.doc_id, hashlib.sha256(r.kept).hexdigest()) for r in repeated_spans.without_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_suffix_array_matches_sorting():
    import numpy as np

    for seed in range(60):
        rng = random.Random(seed)
        text = [rng.randint(1, 3) for _ in range(rng.randint(1, 50))] * rng.randint(1, 3) + [0]
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_order.suffix_array(np.array(text, np.uint16), 10**6).tolist() == expected


def test_sorting_a_shard_takes_few_bytes_for_each_of_its_own():
    import tracemalloc

    letters = random.Random(5)
    parts = [bytes(letters.choices(b"abcdefgh ", k=500)) for _ in range(8000)]
    parts[7] = parts[3][:300] + parts[7][300:]
    repeated_spans.repeated_windows(parts[:2], [1, 1])
    tracemalloc.start()
    found = repeated_spans.repeated_windows(parts, [1] * len(parts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {k: edges for k, edges in enumerate(found) if edges} == {3: [0, 101], 7: [0, 101]}
    assert peak < 40 * 500 * len(parts)


def test_token_files_round_trip(spark, docs, scratch_dir):
    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = token_files.read_token_files(token_files.write_token_files(docs, scratch_dir, path, 2)).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda d: (d is not None, d))


def test_changed_numbers_still_match_a_question(spark):
    question = "a train leaves the station at 9 and drives 120 km in 2 hours how fast"
    other = question.replace("120", "300").replace("9", "7")
    table = spark.createDataFrame([(1, "so " + other), (2, "nothing like it at all in this other text here"), (3, None)], "doc_id long, text string")
    found = template_match.contaminated(table, spark.createDataFrame([(5, question)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.n_changed) for r in found] == [(1, 5, 2)]


def test_values_that_were_equal_by_chance_and_punctuation_do_not_hide_a_question(spark):
    # Made-up questions.
    rolls = "a baker packs 12 rolls in 12 boxes every day how many rolls"
    anna = "yesterday Anna bought some bread and then Anna ate half of it how much is left"
    rows = [(1, rolls.replace("12", "15", 1).replace("12", "9")), (2, anna.replace("then Anna", "then Anna,")), (3, "yesterday Tom bought some bread and then Paul")]
    items = spark.createDataFrame([(5, rolls), (6, anna)], "item_id long, text string")
    found = template_match.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.n_changed) for r in found) == [(1, 5, 2), (2, 6, 0)]


def test_questions_in_a_long_text_are_found_across_its_pieces(spark):
    # Made-up questions and filler.
    question = "yesterday Anna bought 12 red apples and then Anna ate half of them how many are left"
    size, words = template_match.PIECE, question.replace("12", "30").split()
    rows = [(d, " ".join(["filler"] * at + words + ["filler"] * size)) for d, at in enumerate((0, size - 8, size - 1, size, size + 1, 2 * size - 3))]
    items = spark.createDataFrame([(5, question)], "item_id long, text string")
    found = template_match.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    whole = len(words) - template_match.WINDOW + 1
    assert {(r.doc_id, r.position, r.n_changed) for r in found} == {(d, text.split().index("yesterday"), 1) for d, text in rows}
    assert len({r.n_windows for r in found}) == 1 and found[0].n_windows >= whole
    pieces = template_match.with_templates(spark.createDataFrame(rows, "doc_id long, text string"), False)
    assert max(len(r.words) for r in pieces.select("words").collect()) <= size + template_match.WINDOW


def test_targets_stop_at_twice_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    targets = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    assert targets["a"] == 20 and abs(targets["b"] - 1990) < 11 and abs(sum(targets.values()) - 3015) < 1e-6


def test_words_taken_of_each_source_come_near_its_target(spark):
    rows = [(i, " ".join(words(i, 5 + i % 40)), "ab"[i % 4 == 0]) for i in range(600)]
    places, sources = source_mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sizes = spark.createDataFrame([(i, len(t.split()), t) for i, t, _ in rows], "doc_id long, size long, text string").selectExpr("xxhash64(doc_id, text) key", "size")
    taken = {r.source_id: r.taken for r in places.join(sizes, "key").groupBy("source_id").agg({"size": "sum"}).toDF("source_id", "taken").collect()}
    for r in sources.collect():
        assert abs(taken[r.source_id] - r.target) <= 45


def test_grammar_learns_stems_and_scores_held_out_texts(spark):
    # Made-up texts: "zorgish" stands for an insult.
    rows = [(" ".join(words(i, 30) + ["zorgish"] * (i % 2)) + ".", i % 2) for i in range(80)]
    grammar = toxicity.learned_grammar(spark.createDataFrame(rows, "text string, toxic int"))
    matcher = toxicity.Matcher(grammar)
    assert matcher.score("you are zorgish") > 0.7 > 0.1 > matcher.score("you are kind") == matcher.score(None)


def test_forest_tells_random_strings_from_words(spark):
    # Made-up credentials.
    rng = random.Random(5)
    rows = [(i, f'x token = "{rng.getrandbits(160):040x}" and internationalisation{"abcdefgh"[i % 8]}', None) for i in range(60)]
    found = candidates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    labelled = found.withColumn("is_secret", found.candidate.rlike("^[0-9a-f]{40}$"))
    judged = secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), labelled).collect()
    assert len(judged) == 120 and all(r.is_secret == (len(r.candidate) == 40) for r in judged)


def test_every_credential_of_a_word_is_a_candidate(spark):
    # Made-up credentials.
    first, second = "AKIA" + "Q7" * 8, "wJalr/" + "x9Kq" * 8 + "=="
    text = f'{{"id":"{first}","secret":"{second}"}} and ACCESS_KEY_OF_THE_BUILD={first} password=short1234'
    found = candidates(spark.createDataFrame([(1, text, None)], "doc_id long, text string, source string")).orderBy("position", "part").collect()
    assert [(r.position, r.part, r.candidate) for r in found] == [
        (0, 0, first), (0, 1, second), (2, 0, "ACCESS_KEY_OF_THE_BUILD"), (2, 1, first), (3, 0, "password=short1234")]
    assert [r.key_before for r in found] == [0, 1, 0, 1, 1]  # the word before the last one names a key


def test_a_threat_counts_only_when_aimed_at_somebody():
    matcher = toxicity.Matcher(toxicity.Grammar())
    war = "The army will destroy the town. They kill the king. Soldiers hurt the horses. A fire can destroy a forest. Wars kill."
    assert matcher.score("I will kill you") > 0.7 > 0.3 > matcher.score(war * 20)
    assert matcher.score("I will not hurt you") < 0.3 and matcher.score("ich werde dich töten") > 0.7


def test_names_that_open_sentences_may_change(spark):
    # Made-up questions.
    item = "Tom has 3 red apples. Anna buys 5 ripe pears. Paul eats 2 of them. Who has more?"
    other = item.replace("Tom", "Eve").replace("Anna", "Max").replace("Paul", "Ida").replace("3", "8")
    rows = [(1, f"Well then. {other} Nobody knows."), (2, "The cat has slept. Dogs buy nothing ripe. Birds eat some of them."), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' key", "1 found_key")
    items = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in template_match.contaminated(docs, items).collect()} == {(1, 5)}
    assert sorted(r.doc_id for r in template_match.decontaminated(docs, items).collect()) == [2, 3, 4]


def test_texts_are_weighed_alike_at_every_length(spark):
    good = [" ".join(words(i, 30)) for i in range(60)]
    odd = [("Der " * 400, 100), (None, 102), ("", 103), (" ".join(good), 104)] + [("x#$ qq%", i) for i in range(200, 240)]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(good)] + odd, "text string, doc_id long")
    drawn = {r.doc_id: r.log_weight for r in importance_sampling.resampled(docs, docs.where("doc_id < 60")).collect()}
    assert set(range(60)) <= set(drawn) and drawn[102] == drawn[103] == 0 and 104 in drawn and 100 not in drawn and max(drawn) < 200


def test_long_texts_are_weighed_part_by_part(monkeypatch):
    import numpy as np
    import pyarrow as pa

    texts = pa.array(["ab cd ef gh", None, "x" * 50, "one two three four five six", ""])
    whole = [(rows.tolist(), t.to_pylist()) for t, rows in importance_sampling.parts(texts)]
    monkeypatch.setattr(importance_sampling, "PART_BYTES", 12)
    cut = {}
    for t, rows in importance_sampling.parts(texts):
        for row, text in zip(rows.tolist(), t.to_pylist()):
            cut[row] = cut.get(row, b"") + (text.encode() if isinstance(text, str) else text or b"")
    assert whole == [([0, 1, 2, 3, 4], texts.to_pylist())] and cut == {i: (t or "").encode() for i, t in enumerate(texts.to_pylist())}
