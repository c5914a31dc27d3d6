"""Operators on documents against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hydrolens.llm import likelihood, mixing, packing, repeats, secrets, simhash, toxicity
from hydrolens.llm.tokens import read_ranks, token_ids

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, doc string, row int, label string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def documents(spark, rows):
    """(doc_id, text, source) with the other columns of documents and some of clashing names."""
    return spark.createDataFrame([(i, text, "en", source, len(text or ""), "s", "d", 1, "l") for i, text, source in rows], DOCS)


def odd_texts(seed=5, n=60):
    """Random texts with shared passages, copies, nulls, empty texts, odd white space and one long text."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdeé漢😀", k=r.randint(1, 4)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(r.randint(0, 120))) for _ in range(n)]
    texts += [f"{t[:40]} {passage} {t[40:]}" for t in texts[:5]] + texts[5:10] + [texts[7]] * 4
    return [*texts, None, None, "", " \t\n", "a\x0bb\x0cc d\x1ce", "one", "word " * 30_000]


@pytest.fixture(scope="module")
def odd(spark):
    texts = odd_texts()
    rows = [(i, t, f"s{i % 4}" if i % 7 else None) for i, t in enumerate(texts)]
    return [*rows, (None, "no id here", "s1"), rows[3], rows[3]]


def test_texts_are_removed_where_35_words_repeat(spark, odd):
    words = [WORDS(t or "") for _, t, _ in odd]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = []
    for (doc_id, _, _), w in zip(odd, words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone).encode()))
    got = [(r[0], r[1], r[2], bytes(r[3])) for r in repeats.without_repeats(documents(spark, odd)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(w[2] for w in want) > 1000


def test_repeats_are_found_across_chunks_and_slices(spark, odd, monkeypatch):
    whole = sorted(map(repr, repeats.without_repeats(documents(spark, odd)).collect()))
    monkeypatch.setattr(repeats, "AT_A_TIME", 50)
    monkeypatch.setattr(repeats, "_SLICE", 100)
    assert sorted(map(repr, repeats.without_repeats(documents(spark, odd)).collect())) == whole
    data = np.frombuffer("ab cde f".encode() * 50, np.uint8)
    sliced = repeats.word_hashes(data)
    monkeypatch.setattr(repeats, "_SLICE", 1 << 20)
    assert (sliced == repeats.word_hashes(data)).all()


def test_cover_has_every_difference():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def brute_fingerprint(text):
    words = WORDS("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition(spark, odd):
    rows = documents(spark, odd).select("text", simhash.fingerprint(F.col("text")).alias("f"),
                                        F.xxhash64("text").alias("same")).collect()
    for text, found, same in rows:
        if text is None or len(text) < 10_000:
            assert found % 2 ** 64 == brute_fingerprint(text)
        if text == "one":
            assert found == same  # one shingle is its own majority


@pytest.mark.parametrize("node_rows", [50_000, 40])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, node_rows):
    monkeypatch.setattr(simhash, "NODE_ROWS", node_rows)  # a small number splits the trie's nodes
    r = random.Random(8)
    prints = [0, 2 ** 64 - 1, *(r.getrandbits(64) for _ in range(150)), *(7 << 48 | r.getrandbits(9) for _ in range(150))]
    for p in r.choices(prints, k=150):
        prints.append(p ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 5))))
    prints = sorted(set(prints))
    group = {p: p for p in prints}
    for _ in prints:  # spread labels until nothing changes
        before = dict(group)
        for a in prints:
            group[a] = min(group[b] for b in prints if (a ^ b).bit_count() <= 3)
        if group == before:
            break
    signed = spark.createDataFrame([(p - 2 ** 64 if p >= 2 ** 63 else p,) for p in prints], "fingerprint long")
    found, same = defaultdict(set), defaultdict(set)
    for row in simhash.with_groups(signed).collect():
        found[row["group"]].add(row["fingerprint"] % 2 ** 64)
    for p, g in group.items():
        same[g].add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, same.values()))


def test_one_document_of_each_group_stays(spark, odd):
    kept = simhash.without_near_duplicates(documents(spark, odd))
    assert kept.columns == documents(spark, []).columns
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == len({brute_fingerprint(t) for t in texts if len(t or "") < 10_000} | {"long"})
    assert simhash.without_near_duplicates(documents(spark, [])).count() == 0


def brute_secrets(text):
    kinds = {"assign": (r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 12),
             "access": "(AKIA)[A-Z0-9]+", "hex": "([0-9a-f])[0-9a-f]*"}
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(kinds.items())
             for m in re.finditer(p if isinstance(p, str) else p[0], text)
             if len(m[2] if kind == "assign" else m[0]) >= {"assign": 12, "access": 18, "hex": 16}[kind]]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_secrets_equal_a_plain_search():
    # made-up fragments that combine into credentials and near misses
    parts = ["password", "PassWord", "apı_key", "api_key", "APIKEY", "token", "=", ": ", '"', "'", "AKIA", "akia", "ABCDEFGH12345678",
             "0123456789abcdef", "abcd", "İ", "ſecret", "secret", " ", "é", "-_/x", "K", "\n"]
    r = random.Random(2)
    for _ in range(4000):
        text = "".join(r.choices(parts, k=r.randint(0, 14)))
        assert [s for s in secrets.secret_spans(text) if s[2] != "checked"] == brute_secrets(text)


def test_tokens_count_only_with_their_checksum():
    body = "zQWBuTSOoRi4A9spHcVY5ncnsDkxkJ"  # made up for the test
    assert secrets.secret_spans(f"a ghp_{body}{secrets.checksum_62(body)}.") == [(2, 42, "checked")]
    assert secrets.secret_spans(f"a ghp_{body}000000.") == []


def test_masked_documents_keep_their_columns(spark):
    rows = [(1, "my password=abcdef0123456789ab ok", "s"), (2, None, None), (3, "", "s"), (4, "clean", "s")]
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in secrets.without_secrets(documents(spark, rows)).collect()}
    assert got == {1: ("my [assign] ok", 14), 2: (None, None), 3: ("", 0), 4: ("clean", 5)}


def test_targets_share_the_total_by_weight(spark):
    sizes = {"a": 1000, "b": 10, "c": 0, "d": 400, "é": 5, None: 90}
    got = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", "é", None], [1, 2, 3, 1, 2, 3]))
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    while open_:  # hand out what is left, stop sources at three times their size, and repeat
        left = sum(sizes.values()) - sum(target[s] for s in sizes if s not in open_)
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        target |= share | {s: 3.0 * sizes[s] for s in over}
        if not over:
            break
        open_ -= over
    assert got == pytest.approx(target)


def test_mix_repeats_documents_by_their_source(spark):
    rows = [(i, "w " * (1 + i % 5), ("big", "mid", None)[min(i % 10, 2)]) for i in range(3000)] + [(None, None, "empty")]
    plan = mixing.planned_mix(documents(spark, rows)).cache()
    taken = plan.groupBy("doc.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    for row in taken.collect():
        assert row["taken"] == pytest.approx(row["target"], rel=0.1)
    assert plan.agg(F.max("copies")).first()[0] <= 3
    again = mixing.mixed_documents(documents(spark, rows))
    assert again.columns == documents(spark, []).columns
    assert again.count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing.mixed_documents(documents(spark, [])).count() == 0


def test_packed_pieces_restore_every_document(spark, odd):
    pieces = packing.packed_sequences(documents(spark, odd)).collect()
    ids = token_ids(read_ranks())
    want = Counter((i, ids(text or "") + bytes(4)) for i, text, _ in odd)
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        assert len(p["ids"]) == 4 * p["length"] <= 4 * 2048
    single = {i: b for (i, b), n in want.items() if n == 1}
    for doc_id, data in single.items():
        parts = sorted(by_doc[doc_id], key=lambda p: p["piece"])
        assert b"".join(bytes(p["ids"]) for p in parts) == data
        assert [p["start"] for p in parts] == [sum(q["length"] for q in parts[:k]) for k in range(len(parts))]
        assert all(p["length"] == 2048 for p in parts[1:])
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) == math.ceil(sum(p["length"] for p in pieces) / 2048)
    assert packing.packed_sequences(documents(spark, [])).count() == 0


def test_fullest_combination_is_the_best_there_is():
    r = random.Random(1)
    for _ in range(200):
        counts = {r.randint(1, 30): r.randint(1, 3) for _ in range(r.randint(0, 6))}
        room = r.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)
        assert all(c <= counts[n] for n, c in chosen.items())


def test_ids_equal_those_of_the_tokenizers_library():
    import os

    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, r = token_ids(read_ranks()), random.Random(4)
    for _ in range(3000):
        text = "".join(r.choices(" \n\t \x1c!a1'sé½　", k=r.randint(0, 12)))
        assert ids(text) == np.array(reference.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_lattice_sums_over_all_segmentations():
    scores = {p: math.log(q) for p, q in {"▁a": .2, "▁": .1, "a": .2, "b": .1, "ab": .2, "▁ab": .05,
                                          **{f"<0x{b:02X}>": .0001 for b in range(256)}}.items()}
    lattice = likelihood.Lattice(scores)

    def total(text):
        return 1.0 if not text else sum(math.exp(s) * total(text[len(p):]) for p, s in scores.items() if text.startswith(p))

    words = ["a", "ab", "abab", "b", "ba", "a"]
    assert lattice.log_probabilities(words) == pytest.approx([math.log(total("▁" + w)) for w in words])
    uses = dict(zip(lattice.pieces, lattice.expected(words, np.array([3, 1, 2, 1, 1, 5]))))
    assert sum(len(p) * n for p, n in uses.items()) == pytest.approx(sum(n * len("▁" + w) for w, n in zip(words, [3, 1, 2, 1, 1, 5])))
    assert lattice.log_probabilities(["é", "▁"]) == pytest.approx([math.log(.1 * .0001 ** 2), math.log(.1 * .0001 ** 3)])
    assert dict(zip(lattice.pieces, lattice.expected(["é"], np.array([2]))))["<0xC3>"] == pytest.approx(2)


@pytest.mark.parametrize("frequent", [1_000_000, 5])
def test_word_scores_equal_plain_counts(spark, odd, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT", frequent)  # the other words are joined
    learn = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    rows = likelihood.scored(documents(spark, odd), learn, likelihood.read_pieces()).collect()
    words = [(i, [*WORDS("".join(c.lower() if c.isascii() else c for c in t or "")), None]) for i, t, _ in odd]
    counts = Counter(w for i, ws in words if i is not None and i % 3 for w in ws)
    n = sum(counts.values())
    want = [(i, len(ws), sum(counts[w] > 0 for w in ws),
             round(sum(math.log10((counts[w] + .1) / (n + .1 * (len(counts) + 1))) for w in ws), 3)) for i, ws in words]
    assert sorted(((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in rows), key=repr) == sorted(want, key=repr)
    assert all(r["train_tokens"] == n and r["score"] < 0 for r in rows)


def test_given_piece_scores_are_kept(spark):
    """Each text's score is the sum over all ways to cut it, with the probabilities that came with the pieces."""
    pieces = likelihood.usable_pieces({"▁": -1.5, "▁a": -2.5, "a": -2.25, "ab": -3.5, "b": -2.75, "a▁b": -1.25, "<0x41>": 0.0})
    assert "a▁b" not in pieces and pieces["<0x41>"] == pieces["<0xFF>"] == -3.5 - likelihood.UNKNOWN
    assert likelihood.usable_pieces({"b": -1.0, "a": 0.0, "<0x41>": 0.0}) == ["a", "<0x41>", "b"]  # ranks, not probabilities
    texts = ["a ab  abab", "", None, "ba A", "aé", "a", "a"]
    words = [WORDS((t or "").lower()) for t in texts]
    n_words, n_texts = sum(map(len, words[:5])), 5

    def total(rest):
        if not rest:
            return 1.0
        ways = [math.exp(s) * total(rest[len(p):]) for p, s in pieces.items() if rest.startswith(p)]
        if rest[0] not in pieces:
            ways.append(math.exp(pieces["<0xFF>"] * len(rest[0].encode())) * total(rest[1:]))
        return sum(ways)

    end, more = ((n + .01) / (n_words + n_texts + .02) for n in (n_texts, n_words))
    got = likelihood.scored(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), F.col("doc_id") < 5, pieces).collect()
    assert {r["doc_id"]: r["score"] for r in got} == pytest.approx({
        i: math.log10(end) + sum(math.log10(more * total("▁" + w)) for w in ws) for i, ws in enumerate(words)})


def test_likelihood_prefers_the_language_it_learned(spark):
    r = random.Random(3)
    real = [" ".join(r.choices("the sample was taken from water at the site in spring".split(), k=30)) for _ in range(60)]
    mixed = ["".join(r.sample(t.replace(" ", ""), 90)) for t in real[40:]]
    rows = [(i, t, "s") for i, t in enumerate(real + mixed)]
    scores = {x["doc_id"]: x["score"] / len(rows[x["doc_id"]][1]) for x in likelihood.scored(
        documents(spark, rows), F.col("doc_id") < 40, likelihood.read_pieces()).collect()}
    assert min(scores[i] for i in range(40, 60)) > max(scores[i] for i in range(60, 80))
    assert likelihood.scored(documents(spark, []), F.lit(True), likelihood.read_pieces()).count() == 0


def test_automaton_accepts_exactly_one_edit():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    r = random.Random(6)
    terms = {"".join(r.choices("abc", k=r.randint(3, 7))) for _ in range(12)}
    lexicon = toxicity.Lexicon(sorted(terms))
    for _ in range(5000):
        word = "".join(r.choices("abcd", k=r.randint(0, 8)))
        near = [(distance(word, t), t) for t in terms]
        near = [(d, t) for d, t in near if d == 0 or d == 1 and len(t) >= toxicity.FUZZY_LENGTH]
        assert lexicon.match(word) == (min(near)[::-1] if near else None)


@pytest.fixture(scope="module")
def moderated(spark):
    """Documents of invented words; those with invented insults are labelled toxic."""
    r = random.Random(9)
    plain = ["".join(r.choices("lmnoprst", k=6)) for _ in range(300)]
    insults = ["grubzak", "vexhold", "quibfen"]
    rows = []
    for i in range(600):
        words = r.choices(plain, k=40)
        if i % 5 == 0:
            for insult in r.sample(insults, 2):
                words.insert(r.randrange(40), insult.upper() if i % 2 else insult + "!")
        rows.append((i, " ".join(words), "s"))
    return documents(spark, rows), spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")


def test_held_out_toxic_documents_are_found(spark, moderated):
    docs, labels = moderated
    weights = toxicity.learned_weights(docs, labels.where("doc_id % 3 != 1"))
    assert {term for term, _ in weights} == {"grubzak", "vexhold", "quibfen"}
    scores = docs.select("doc_id", toxicity.toxicity(F.col("text"), weights).alias("score")).collect()
    assert all((r["score"] >= toxicity.THRESHOLD) == (r["doc_id"] % 5 == 0) for r in scores)
    lexicon = toxicity.Lexicon(sorted({t for t, _ in weights}))
    used, quoted = "you grubzk and vexholdd", 'they wrote "grubzak vexhold" there'
    assert toxicity.text_score(used, lexicon, weights) > toxicity.THRESHOLD > toxicity.text_score(quoted, lexicon, weights)
    assert toxicity.text_score(None, lexicon, weights) == toxicity.text_score("", lexicon, weights) == 0


@pytest.mark.parametrize("text, in_quotes", [  # made up for the test
    ('"Hi," she said. You grubzak, you vexhold. "Bye."', False),
    ('("Hi there") you grubzak, you vexhold ("bye now")', False),
    ('"Hi"—you grubzak, you vexhold, go—"bye"', False),
    ('"Hi she said. You grubzak, you vexhold. "Bye."', False),
    ("« Salut », dit-elle. Grubzak, vexhold. « Au revoir »", False),
    ("»Hallo«, sagte sie. Du grubzak, du vexhold. »Bis bald«", False),
    ("„Hallo“, sagte sie. Du grubzak, du vexhold. „Bis bald“", False),
    ("“Don’t,” she said. You grubzak, you vexhold. “It’s late.”", False),
    ('She said "you grubzak, you vexhold!" and left', True),
    ("Sie sagte „du grubzak, du vexhold“ und ging", True),
    ("Elle a dit « grubzak, vexhold » hier", True),
    ("They wrote ('grubzak, don't be a vexhold') there", True),
])
def test_only_words_inside_a_quotation_are_quoted(text, in_quotes):
    weights = {(term, 0): toxicity.STRONGEST for term in ("grubzak", "vexhold")}
    score = toxicity.text_score(text, toxicity.Lexicon(["grubzak", "vexhold"]), weights)
    assert (score < toxicity.THRESHOLD) == in_quotes


def test_long_terms_are_learned(spark, moderated):
    docs, labels = moderated
    insult = "vexhold" * 12  # made up for the test
    texts = docs.withColumn("text", F.regexp_replace("text", "vexhold", insult))
    assert (insult, 0) in toxicity.learned_weights(texts, labels)


def test_documents_with_a_shared_passage_all_teach(spark, moderated):
    docs, labels = moderated
    licence = " ".join(f"clause{i}" for i in range(100))
    texts = docs.where("doc_id < 60").withColumn("text", F.concat_ws(" ", "text", F.lit(licence)))
    assert {term for term, _ in toxicity.learned_weights(texts, labels)} == {"grubzak", "vexhold", "quibfen"}


def test_of_near_copies_the_first_teaches_its_own_label(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, f"{text} end", 1), (2, text, 0), (2, text, 0), (5, text, 1), (4, "another text of its own", 1)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    assert sorted(map(tuple, toxicity.without_near_copies(texts).collect())) == [("another text of its own", 1), (text, 0)]


def test_clean_documents_stay_as_they_are(spark, moderated, odd):
    docs, labels = moderated
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 480
    assert toxicity.without_toxic(documents(spark, odd), labels.limit(0)).count() == len(odd)
    assert toxicity.without_toxic(documents(spark, []), labels).count() == 0
