"""The document operators against plain versions of what they compute, on small made-up texts."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecheck.llm import set_join
from lakecheck.llm.disclosure import find_personal_data, personal_data, redact
from lakecheck.llm.exact_copies import exact_copies
from lakecheck.llm.language_model import score_texts
from lakecheck.llm.line_windows import repeated_runs, without_repeated_lines
from lakecheck.llm.mixing import mix
from lakecheck.llm.packing import hilbert, pack
from lakecheck.llm.secret_scan import find_secrets
from lakecheck.llm.set_join import alike_documents
from lakecheck.llm.toxicity import fit_tagger, tag_toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "pa") for b in ("n", "st", "rum", "lia", "do", "x")]
SCHEMA = "doc_id long, text string, source string, shuffle string, block int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if r.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, odd and long texts; ids without gaps but for one missing id."""
    base = prose(1, 120).split()
    near = [" ".join(base[:i] + ["new" + str(i)] + base[i + 1 :]) for i in (3, 50, 51, 90)]
    rows = [" ".join(base), " ".join(base), *near, prose(2, 120), None, "", "\n\t ", "one two", "one two", "One  TWO", prose(3, 5000), "é ß 漢字 🎉" * 3]
    rows += [prose(i, 60) for i in range(4, 20)]
    return [(i + 1, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # shuffle and block are also names that operators use inside
    return spark.createDataFrame([(*t, "extra", 1) for t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda c: F.length(c).cast("long")])
def test_exact_copies_are_equal_texts_even_when_fingerprints_clash(docs, texts, fingerprint):
    groups = defaultdict(list)
    for i, t, _ in texts:
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies(docs, fingerprint=fingerprint).collect()}
    assert got == want


def test_alike_documents_are_the_components_of_all_pairs(docs, texts):
    sets = {}
    for i, t, _ in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in alike_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_small_sets_that_are_just_alike_enough_are_linked(spark):
    """Pairs with a similarity of exactly 0.8, whose shingles no third document shares."""
    rows = []
    for i in range(150):
        n = (4, 8, 24, 12, 40)[i % 5]
        text = [f"w{i}x{k}" for k in range(n + n // 4 + 4)]
        rows += [(2 * i, " ".join(text[: n + 4])), (2 * i + 1, " ".join(text))]
    got = {r.doc_id: r.component_id for r in alike_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_large_groups_of_near_copies_need_few_comparisons(spark, monkeypatch):
    """Made-up variants of one text: many are like the text itself, and most others are like no variant."""
    base, rows = [f"w{i}" for i in range(150)], []
    for i in range(240):
        r = random.Random(i)
        text = list(base)
        for k in r.sample(range(150), i % 7):
            text[k : k + 1] = [] if k % 3 else [f"x{i}y{k}"]
        rows.append((i, " ".join(text)))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    pairs, compared = [], set_join.compared

    def counting(candidates, *args):
        pairs.append(candidates.count())
        return compared(candidates, *args)

    monkeypatch.setattr(set_join, "compared", counting)
    got = {r.doc_id: r.component_id for r in alike_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == group
    assert sum(pairs) < 10 * len(rows)


def test_each_text_of_an_id_links_it(spark):
    long, short = prose(31, 200), prose(32, 30)
    rows = [(1, long), (2, short), (3, long), (3, short), (3, short), (4, prose(33, 40))]
    got = {r.doc_id: r.component_id for r in alike_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4}


def test_repeated_passages_are_cut_once(spark):
    passage = "This passage is long enough to count. It has a second sentence, too. And it ends with a third one. "
    rows = [(1, "First. " + passage + "End of one.", None), (2, "Second. " + passage + "End of two.", None), (3, passage, "x"), (4, None, "x"), (5, "Short. " * 9, "x")]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines string")).collect()}
    assert got == {1: rows[0][1], 2: "Second. End of two.", 3: "", 4: None, 5: rows[4][1]}


def test_all_runs_are_counted_once(docs):
    """What is found to repeat is stored, so its later uses don't count all runs again."""
    runs = repeated_runs(docs.select("doc_id", F.lit(0).alias("version"), "text").filter("text is not null"))
    assert "explode(hash" not in runs._jdf.queryExecution().optimizedPlan().toString().replace("posexplode", "")


def test_runs_meet_in_one_shuffle(docs):
    runs = repeated_runs(docs.select("doc_id", F.lit(0).alias("version"), "text").filter("text is not null"))
    assert runs._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(") == 1


def test_no_passage_of_fifty_words_stays_twice(spark):
    """Passages in one long sentence, across sentence ends, wrapped otherwise, and in the same text again."""
    def plain(seed, n):
        r = random.Random(seed)
        return [r.choice(WORDS) + r.choice(WORDS) for _ in range(n)]

    rows = [(0, " ".join(plain(0, 900)))]
    for i in range(1, 60):
        source = rows[i * 7 % i][1].split()
        at = i * 13 % max(1, len(source) - 50)
        passage = source[at : at + 50 + i % 9]
        ends = [w + "." if i % 3 == 0 and k % 20 == 0 else w for k, w in enumerate(plain(i, 150))]
        rows.append((i, " ".join(ends[: 40 + i]) + " " + ("\n" if i % 2 else " ").join(passage) + " " + " ".join(ends[40 + i :])))
    rows.append((60, " ".join(plain(60, 70) * 2)))

    def repeats(texts):
        """Each text's places where 50 words begin that were there before."""
        seen, out = set(), {}
        for i, text in sorted(texts.items()):
            w = text.split()
            runs = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
            out[i] = [k for k, run in enumerate(runs) if run in seen or run in runs[:k]]
            seen.update(runs)
        return out

    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    before = repeats(dict(rows))
    assert sum(map(bool, before.values())) > 50 and not any(repeats(got).values())
    assert all(got[i] == text for i, text in rows if not before[i])


def test_long_sentence_is_cut_as_a_whole(spark):
    sentence = prose(8, 70).replace(".", "") + ". "
    rows = [(1, "One. " + sentence + "End."), (2, "Two. " + sentence + "Stop."), (3, sentence)]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "Two. Stop.", 3: ""}


def test_short_lines_repeat_as_one_passage(spark):
    items = "".join(f"item {i}\n" for i in range(12))
    rows = [(1, "One\n" + items + "end"), (2, "Two\n" + items + "stop"), (2, "Another text with the same id"), (None, "x y z"), (None, "Three\n" + items)]
    got = sorted(r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == sorted(["One\nend", "Two\nstop", "Another text with the same id", "x y z", "Three\n" + items])


def test_texts_without_ids_are_told_apart_when_short_hashes_clash(spark):
    passage, unique = prose(31, 60) + ". ", prose(32, 60) + ". "
    numbered = spark.range(300000).select(F.col("id").cast("string").alias("i"))
    texts = [numbered.select(F.concat(F.lit(t), "i").alias(n)).withColumn("h", F.hash(n)) for t, n in ((passage, "copy"), (unique, "other"))]
    pair = texts[0].join(texts[1], "h").first()
    rows = [(None, passage + "One."), (None, pair.copy), (None, pair.other)]
    got = {r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert pair.other in got and len(got & {t for _, t in rows}) == 2


def test_mix_meets_targets_and_repeats_itself(docs, texts):
    rows = mix(docs).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 3 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 12 for s in target)
    again = mix(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_tiny_sources_meet_their_targets_too(spark, monkeypatch):
    monkeypatch.setattr("lakecheck.llm.mixing.BLOCKS", 2**9)
    rows = [(i, "w " * 500, f"big{i % 3}") for i in range(150)] + [(1000 + i, "a b c", f"tiny{i:02}") for i in range(20)] + [(2000 + i, "w " * 40, "mid") for i in range(20)]
    taken, target = Counter(), {}
    for r in mix(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)).collect():
        assert r.taken <= 3 * r.size and (r.first_slot is None) == (r.taken == 0)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(taken[s] == target[s] == 9 for s in target if s.startswith("tiny"))
    assert all(abs(taken[s] / target[s] - 1) < 0.05 for s in target)


def test_base_scores_are_smoothed_counts_and_the_model_beats_them(spark):
    # Two made-up languages that never mix: the words before tell which one comes next.
    r = random.Random(5)
    lines = [(i, " ".join(r.choice(WORDS[:20] if i % 2 else WORDS[20:]) for _ in range(80)) if i else None) for i in range(300)]
    rows = score_texts(spark.createDataFrame(lines, "doc_id long, text string"), F.col("doc_id") % 10 == 0).collect()
    count = Counter(w for i, t in lines if i % 10 for w in [*(t or "").split(), None])
    n, v = sum(count.values()), len(count)
    for row in rows:
        words = [*(lines[row.doc_id][1] or "").split(), None]
        assert math.isclose(row.base_score, sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(count[w] > 0 for w in words), n)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_tagger_finds_toxic_documents_it_has_not_seen(spark):
    # The insult is made up; it stands for what labels call toxic.
    rows = [(i, prose(i, 50) + (" you zorgface you zorgface now" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)] + [(400, None, None), (401, "", 0)]
    all_rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = fit_tagger(all_rows, all_rows.filter("doc_id % 5 <> 0"))
    got = {r.doc_id: r for r in tag_toxicity(all_rows, tagger).collect()}
    assert len(got) == len(rows)
    assert all((got[i].score >= 0.5) == bool(t) for i, _, t in rows)
    assert "zorgface" in [rows[0][1][s.start : s.end] for s in got[0].spans][0]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer file")
def test_packed_pieces_are_all_tokens(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t, _ in texts}
    pieces, fill = defaultdict(bytes), defaultdict(int)
    rows = pack(docs, TOKENIZER).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(pieces[r.doc_id]) and zlib.crc32(r.ids) == r.ids_crc32
        pieces[r.doc_id] += r.ids
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert dict(pieces) == want
    assert all(n <= 2048 and n & (n - 1) == 0 for n in fill.values())


def test_names_of_special_tokens_are_special_in_their_own_case_only(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("lakecheck.llm.packing.PART", 40)  # several parts, so words are remembered
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["<|endoftext|>", "<|EndOfText|>", "a<|endoftext|><|ENDOFTEXT|> b", "a<|ENDOFTEXT|><|endoftext|> b", "<|startoftext|>x y", "a <|endoftext|>"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = defaultdict(list)
    for r in sorted(pack(docs, TOKENIZER).collect(), key=lambda r: (r.doc_id, r.start)):
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1)
    keys = hilbert(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[:, np.argsort(keys)])).sum(0) == 1).all()


def test_secrets_by_form_and_by_randomness(spark):
    # All credentials here are made up for the test.
    r = random.Random(3)
    key = "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    text = f"é password: 'hunter2hunter2' token=short AKIA{'Q7' * 8} {'0f' * 20}"
    long_words = [(i, " ".join("antidisestablishment" + w * 2 for w in WORDS)) for i in range(2, 12)]
    rows = spark.createDataFrame([(0, text), (1, f"see {key}."), (12, None), *long_words], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(rows).collect()}
    assert got[0] == [("assign", 2, 27), ("access", 41, 61), ("hex", 62, 102)]
    assert got[1] == [("random", 4, 44)] and not any(got[i] for i in range(2, 13))


def test_random_letters_are_found_without_other_words_to_compare_with(spark):
    # Keys made up for the test, of letters only.
    r = random.Random(4)
    keys = ["".join(r.choice(letters) for _ in range(48)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")]
    rows = [(i, f"see {key}.") for i, key in enumerate(keys)] + [(2, "a not-altogether-unexpected-outcome, internationalisation_of_things")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: [("random", 4, 52)], 1: [("random", 4, 52)], 2: []}


def test_very_long_numbers_are_no_addresses():
    assert personal_data(f"{'0' * 5000}1.2.3.4 and {'9' * 5000}.2.3.4") == [(0, 5007, "ip")]


def test_personal_data_and_redaction(spark):
    # Made-up contacts; the card number is a well-known test number.
    text = "Ü mail a.b@c.de, ip 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    assert [(text[a:b], k) for a, b, k in personal_data(text)] == [
        ("a.b@c.de", "email"), ("10.0.0.25", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone"),
    ]
    assert redact("to a@b.c now", personal_data("to a@b.c now")) == "to [email] now"
    rows = [(i, f"{prose(i, 30)} reachme a{i}@b.example {prose(i + 99, 30)}") for i in range(9)] + [(9, None)]
    found = {r.doc_id: [s.kind for s in r.found] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: ["email", "term"] for i in range(9)} | {9: []}


@pytest.mark.parametrize("job", [exact_copies, alike_documents, without_repeated_lines, mix, find_secrets, find_personal_data, lambda d: score_texts(d, F.lit(False))])
def test_empty_tables_and_rows_without_ids(spark, empty, job):
    assert job(empty).collect() == []
    odd = spark.createDataFrame([(None, "a b c", None, None, None), (None, None, None, None, None), (1, None, None, None, None)], SCHEMA)
    assert {r.doc_id if "doc_id" in r else None for r in job(odd).collect()} == {None, 1}
