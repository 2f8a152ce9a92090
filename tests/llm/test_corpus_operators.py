"""Corpus operators against brute force, the tokenizers' libraries or held-out labels, on texts made up for the tests."""

import collections
import hashlib
import itertools
import random
import re
import struct

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (decontamination, fingerprints, jaccard_join, language_id, repeated_text, resources,
                          sentencepiece_codec, token_counts, token_files, toxicity, url_filter)

SYLLABLES = ["ba", "ko", "ri", "tun", "sel", "mo", "dar", "ép", "ü"]
SCHEMA = "doc_id bigint, text string, lang string, ids string, row string"


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, periodic and odd texts; columns whose names clash with results."""
    rng = random.Random(7)
    base, passage = prose(rng, 200), prose(rng, 90)
    words = base.split()
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(40)] + [base] * 4
    texts += [" ".join(words[:k] + ["new"] + words[k + 1:]) for k in (5, 90, 150)]
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(5)]
    texts += ["ab " * 300, None, "", "  ", "?!", "One", "日本語 text 😀 it's 1,234.5\n\n  x\t", "x" * 3000, "a b c", "a b c"]
    return [(i, t, "xx", None, "r") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows + [rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = re.findall(r"(?:[^\W_]|[^\x00-\x7f])+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(rows, documents, none):
    every = rows + [rows[0]]
    sets = [shingle_set(r[1]) for r in every]
    links, group = collections.Counter(), list(range(len(every)))
    for a, b in itertools.combinations(range(len(every)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    want = sorted((r[0], every[g][0], links[i]) for i, (r, g) in enumerate(zip(every, group)))
    assert sorted(map(tuple, jaccard_join.near_duplicates(documents).collect())) == want
    assert jaccard_join.near_duplicates(none).count() == 0


def test_one_of_each_group_stays(spark, rows, none):
    unnamed = [(None, text, "xx", None, "r") for text in ("one text", "another text", "one text")]
    first = [r for r in rows if r[0] < 47]  # the last seven are copies and near copies of one text
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(first + [first[0]] + unnamed, SCHEMA)).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == list(range(41))
    assert sorted(r["text"] for r in kept if r["doc_id"] is None) == ["another text", "one text"]
    assert jaccard_join.keep_one_of_each(none).count() == 0


def test_large_buckets_and_blocks_lose_no_link(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK", 2)
    test_near_duplicates_match_all_pairs(rows, spark.createDataFrame(rows + [rows[0]], SCHEMA),
                                         spark.createDataFrame([], SCHEMA))


@pytest.mark.parametrize("crowd", [1500, 1])
def test_repeated_text_matches_brute_force(rows, documents, none, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    texts = [(r[0], (r[1] or "").encode()) for r in rows + [rows[0]]]
    counts = collections.Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    want = []
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - 399):
            if counts[text[i:i + 400]] > 1:
                gone[i + 1:i + 401] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[1:-1]])
        want.append((doc_id, kept, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum())))
    found = repeated_text.remove_repeated_text(documents).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans")
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in found.collect()) == sorted(want)
    assert repeated_text.remove_repeated_text(none).count() == 0


@pytest.mark.parametrize("crowd", [1500, 1])
def test_repeated_passages_match_brute_force(spark, rows, none, monkeypatch, crowd):
    """Shared passages of 50 and of 51 short words, between other texts and with other white space."""
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    rng = random.Random(3)
    brief, enough = (" ".join(rng.choices("abcdefghijklmnop", k=k)) for k in (50, 51))
    han = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(60))
    texts = [r[1] for r in rows] + [f"{prose(rng, 9)} {x} {prose(rng, 9)}" for x in (
        brief, brief, enough, enough.replace(" ", "\n "), han, han)]
    split = [re.findall(r"([\u3000-\u9fff]|[^\s\u3000-\u9fff]+)(\s*)", t or "") for t in texts]
    windows = [[tuple(w for w, _ in s[i:i + 51]) for i in range(len(s) - 50)] for s in split]
    counts = collections.Counter(w for x in windows for w in x)
    want = []
    for i, (text, pairs) in enumerate(zip(texts, split)):
        gone = {k for j, w in enumerate(windows[i]) if counts[w] > 1 for k in range(j, j + 51)}
        left = "".join(w + s for k, (w, s) in enumerate(pairs) if k not in gone)
        want.append((i, left if gone else text or ""))
    assert [len(want[k][1]) < len(texts[k]) for k in range(-6, 0)] == [False, False, True, True, True, True]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = repeated_text.remove_repeated_passages(table).select("doc_id", "kept").collect()
    assert sorted((r[0], bytes(r[1]).decode()) for r in found) == want
    assert repeated_text.remove_repeated_passages(none).count() == 0


def test_pipeline_cuts_passages_of_over_50_words(spark):
    rng = random.Random(4)
    passage = " ".join(rng.choices("abcdefghijklmnop", k=51))
    table = spark.createDataFrame([(i, f"{prose(rng, 60)} {passage}", 0) for i in range(2)],
                                  "doc_id bigint, text string, n_chars bigint")
    left = corpus_pipeline.unrepeated_text(spark, table, "").collect()
    assert all(passage not in r["text"] and len(r["text"].split()) == 60 and r["n_chars"] == len(r["text"]) for r in left)


def test_pipeline_runs_from_documents_to_ids(spark, workdir):
    """Documents in two invented languages, with a copy, a benchmark item, a null, an empty and a repeated row."""
    import sentencepiece
    rng = random.Random(8)
    kinds = [["tak", "vor", "nie", "lup"], ["olu", "ema", "sio", "una"]]
    texts = [" ".join("".join(rng.choices(kinds[i % 2], k=3)) for _ in range(60)) for i in range(40)]
    rows = [(i, t, ["north", "south"][i % 2], "made up", len(t)) for i, t in enumerate(texts)]
    rows += [(50, texts[3], "south", "made up", len(texts[3])), (51, None, None, None, None), (52, "", "north", None, 0), rows[4]]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        workdir + "/documents.parquet")
    spark.createDataFrame([(1, " ".join(texts[7].split()[5:45])), (2, None)], "item_id bigint, text string").write.parquet(
        workdir + "/benchmark.parquet")
    library = sentencepiece.SentencePieceProcessor(model_proto=resources.vocabulary_file(resources.BPE_PIECES))
    found = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, workdir).collect()}
    assert found == {i: library.encode(t) for i, t in enumerate(texts) if i != 7}


def test_pieces_equal_the_library(rows, documents, none):
    import sentencepiece
    model = resources.vocabulary_file(resources.BPE_PIECES)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = {r[0]: library.encode(r[1] or "") for r in rows}
    encoded = sentencepiece_codec.encode_documents(documents, model)
    decoded = sentencepiece_codec.decode_documents(encoded, model).collect()
    assert all(r["ids"] == want[r["doc_id"]] and r["decoded"] == (r["text"] or "") for r in decoded)
    counts = token_counts.count_tokens(documents, model).collect()
    assert len(counts) == len(rows) + 1 and all(n == len(want[i]) for i, n in counts)
    assert token_counts.count_tokens(none, model).count() == 0


def test_token_files_round_trip(spark, rows, documents, none, workdir):
    from tokenizers import Tokenizer
    vocabulary = resources.vocabulary_file(resources.BYTE_BPE)
    library = Tokenizer.from_str(vocabulary.decode())
    token_files.write_token_files(documents, f"{workdir}/tokens", vocabulary, end_id=2)
    found = sorted(token_files.read_token_files(spark, f"{workdir}/tokens").collect(), key=lambda r: r["start"])
    start = 0
    for (doc_id, text, *_), row in zip(sorted(rows + [rows[0]], key=lambda r: r[0]), found, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (doc_id, start, ids) == (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist())
        start += len(ids)
    some = token_files.read_token_files(spark, f"{workdir}/tokens", [3, 44]).collect()
    assert sorted(r["doc_id"] for r in some) == [3, 44]
    token_files.write_token_files(none, f"{workdir}/none", vocabulary, end_id=2)
    assert token_files.read_token_files(spark, f"{workdir}/none").count() == 0


def test_names_of_added_tokens_become_tokens(spark, workdir):
    """Texts made up for the test, with the name of a token in several places."""
    from tokenizers import Tokenizer
    vocabulary = resources.vocabulary_file(resources.BYTE_BPE)
    library = Tokenizer.from_str(vocabulary.decode())
    name = library.get_added_tokens_decoder().popitem()[1].content
    texts = [name, f"one  {name} two", f"it{name}'s\n\n{name}{name}  ", f"{name[:5]}", f"{name[5:]} x", f"a <{name}> b 1{name}2"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    token_files.write_token_files(table, f"{workdir}/tokens", vocabulary, end_id=2)
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist()
             for r in token_files.read_token_files(spark, f"{workdir}/tokens").collect()}
    assert found == {i: [*library.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_contamination_matches_all_pairs(spark, rows, documents, none):
    items = [(i, " ".join(rows[40][1].split()[a:a + n])) for i, (a, n) in enumerate([(3, 12), (50, 60), (100, 30)])]
    items += [(8, None), (9, "a b c"), (10, prose(random.Random(1), 40))]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    want = sorted((r[0], i) for r in rows + [rows[0]] for i, t in items if t and len(t.split()) >= 5
                  and len(shingle_set(t) & shingle_set(r[1])) >= 0.8 * len(shingle_set(t)))
    found = decontamination.find_contamination(documents, table).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == want and want
    assert decontamination.find_contamination(none, table).count() == 0


def test_fingerprints(rows, documents, none):
    found = fingerprints.compare_fingerprints(documents.dropDuplicates(["doc_id"])).collect()
    order = sorted(rows, key=lambda r: -r[0])
    by_text = collections.defaultdict(set)
    for r in found:
        at = next(i for i, o in enumerate(order) if o[0] == r["doc_id"])
        text, other = order[at][1] or "", order[(at + 1) % len(order)][1] or ""
        edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        by_text[text].add(r["fingerprint"])
    assert len(found) == len(rows) and all(len(x) == 1 for x in by_text.values())
    assert fingerprints.compare_fingerprints(none).count() == 0


def test_fingerprints_equal_plain_hashing(rows, documents):
    def of_array(terms):
        value = 42
        for term in terms:
            value = xxhash.xxh64_intdigest(struct.pack("<q", term), value)
        return f"{value:X}"

    def signed(value):
        return value - (value >> 63 << 64)

    texts = {r[0]: r[1] or "" for r in rows}
    terms = {i: sorted({signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in regex.split(r"[^\p{L}\p{M}\p{N}]+", t.lower()) if w})
             for i, t in texts.items()}
    counts = collections.Counter(t % fingerprints.BUCKETS for found in terms.values() for t in found)
    low, high = fingerprints.LEAST_SHARE * len(texts), fingerprints.MOST_SHARE * len(texts)
    for r in fingerprints.compare_fingerprints(documents.dropDuplicates(["doc_id"])).collect():
        kept = [t for t in terms[r["doc_id"]] if low <= counts[t % fingerprints.BUCKETS] <= high]
        parts = [[t for t in kept if t % prime == 0] for prime in fingerprints.PARTS]
        whole = terms[r["doc_id"]]
        last = of_array(whole) if whole else f"{xxhash.xxh64_intdigest(texts[r['doc_id']].encode(), 42):X}"
        assert r["fingerprint"] == "-".join([of_array(p) if p else "" for p in parts] + [last])


@pytest.mark.parametrize("ids", [[None, 1, 2, 5000], [None, None, None], [-(2**63), 2**63 - 1, 0, None, None], [7],
                                 [k * 10**9 for k in range(300)]])
def test_next_document_of_sparse_and_missing_ids(spark, ids):
    table = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)], "doc_id bigint, text string").repartition(3)
    found = fingerprints.with_next(fingerprints.in_ranges(table), ["doc_id", "text"]).collect()
    follows = {r["text"]: r["next"]["text"] for r in found}
    chain, text = [], f"text {max(range(len(ids)), key=lambda n: (ids[n] is not None, ids[n] or 0))}"
    for _ in ids:
        chain.append(ids[int(text.split()[1])])
        text = follows[text]
    assert len(found) == len(set(follows.values())) == len(ids)
    assert chain == sorted(ids, key=lambda i: (i is None, -(i or 0)))


def test_languages_and_toxicity_on_held_out_texts(spark, none):
    """Two invented languages; in one document out of four, an invented swear word."""
    rng, rows = random.Random(5), []
    for i in range(400):
        words = ["".join(rng.choices(["tak", "vor", "nie"] if i % 2 else ["olu", "ema", "sio"], k=3)) for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = "zzgrumpf" + rng.choice("aei")
        rows.append((i, " ".join(words), "north" if i % 2 else "south", int(i % 4 == 0)))
    rows.append((500, None, None, None))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    learn, test = table.where("doc_id % 5 <> 0"), table.where("doc_id % 5 = 0")
    named = language_id.identify_language(test, language_id.learn_languages(learn)).collect()
    assert all(r["lang_pred"] == (r["lang"] or "und") for r in named)
    model = toxicity.learn_toxicity(learn.select("doc_id", "text"), learn.select("doc_id", "toxic"))
    scored = toxicity.tag_toxicity(test, model).join(test, "doc_id").collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)
    assert all(r["text"][s["start"]:s["end"]].startswith("zzgrumpf") for r in scored for s in r["spans"])
    untaught = toxicity.learn_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.tag_toxicity(test, untaught).where("score >= 0.5").count() == 0
    assert language_id.identify_language(test, {}).where("lang_pred <> 'und'").count() == 0


def test_short_texts_in_no_known_language_are_rejected(spark):
    """Two invented languages; ties and random letters are rejected at any length, short texts in a language are not."""
    rng = random.Random(6)
    kinds = {"north": ["tak", "vor", "nie"], "south": ["olu", "ema", "sio"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(40 if i < 300 else 8)), lang)
            for i, lang in enumerate(["north", "south"] * 200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    languages = language_id.learn_languages(table.where("doc_id < 300"))
    brief = language_id.identify_language(table.where("doc_id >= 300"), languages).collect()
    assert len(brief) == 100 and all(r["lang_pred"] == r["lang"] and not r["rejected"] for r in brief)
    noise = ["".join(rng.choices("bcdfghjpqwxyz    ", k=k)) for k in (5, 50, 300, 900) for _ in range(50)]
    found = language_id.identify_language(spark.createDataFrame(list(enumerate(noise)), "doc_id bigint, text string"), languages)
    assert found.where("rejected").count() >= 190


def test_url_rules(spark):
    urls = ["http://www.Example.com/en/1", "https://m.example.com/en/2?x=1", "http://a.net/es/", "http://a.org/x",
            "http://com", "http://b.com/?q", "nothing", None, "http://xcom/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert [found[i]["rule"] for i in range(9)] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, "com/",
                                                    None, None, None]
    assert (found[0]["host"], found[1]["path"], found[7]["host"], found[7]["path"]) == ("www.example.com", "/en/2", "", "")
    assert [found[i]["verdict"] for i in (0, 1, 2, 5)] == ["allow", "block", "block", "allow"]
    assert all(r["verdict"] in ("allow", "block") for r in found.values())
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
