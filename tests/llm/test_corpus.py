"""Corpus operators against brute force, exact round trips and held-out labels, on
texts that the tests make up (random words; the identifiers in them are invented)."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.llm import decontamination, line_dedup, mixing, near_dedup, page_text, personal_data, quality, repeats, token_files
from rxledger.llm.fingerprints import fingerprint, hashes_only, likeness

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts, sources=None):
    rows = [(i, t, None, sources[i] if sources else None, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


ODD = {900: None, 901: "", 902: " \n\t", 903: "one", 904: "ONE", 905: "one two"}


@pytest.fixture(scope="module")
def copies():
    """Groups of near copies of different closeness, exact copies and odd texts."""
    rng = random.Random(5)
    texts = dict(ODD)
    for g in range(12):
        base = words(rng, 150)
        for c in range(12):
            own = list(base)
            for _ in range(rng.randint(0, 6)):
                own[rng.randrange(150)] = words(rng, 1)[0]
            texts[g * 20 + c] = " ".join(own)
        texts[g * 20 + 15] = texts[g * 20 + 3].upper()
    return texts


def test_near_duplicates_equal_all_pairs(spark, copies):
    sets = {i: shingles(t) for i, t in copies.items()}
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    got = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, copies)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }


def test_near_duplicates_of_nothing_and_without_ids(spark):
    assert near_dedup.near_duplicates(table(spark, {})).count() == 0
    rows = [(None, "a b c d e f", None, None, None), (1, "a b c d e f", None, None, None)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (1, 1, True)]


def test_token_files_round_trip(spark, copies, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    texts = copies | {950: "It's 3.5 É́ ß <|endoftext|> 日本\x0bx y's", 951: "long " * 30_000}
    path = scratch + "/tokens"
    token_files.write_token_files(table(spark, texts), path, file)
    tokenizer, at = Tokenizer.from_file(file), 0
    got = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    digest = {r.doc_id: r for r in token_files.token_file_digest(spark, path).collect()}
    assert [r.doc_id for r in got] == sorted(texts)
    for r in got:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.tokens, r.start) == (ids, at)
        assert digest[r.doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    one = token_files.read_token_files(spark, path).where("doc_id = 3")
    assert one.count() == 1


@pytest.mark.parametrize("texts", [["a <|ENDOFTEXT|> b", "<|endoftext|> b", "x<|endoftext|>y A"], ["<|endoftext|>", "b <|EndOfText|>", "b"]])
def test_special_tokens_depend_on_case_in_any_order(texts):
    import pyarrow as pa
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    ids, n = token_files.Encoder(file).encode(pa.array([*texts, None, "plain words"]))
    want = [[*Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids, 1] for t in [*texts, "", "plain words"]]
    assert (ids.tolist(), n.tolist()) == ([i for w in want for i in w], [len(w) for w in want])


def test_quality_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = table(spark, {1: "some text", 2: None})
    assert [r.score for r in quality.quality_scores(docs, quality.fit_quality(docs, labels)).collect()] == [0.5, 0.5]
    assert quality.good_documents(docs.limit(0), quality.fit_quality(docs.limit(0), labels)).count() == 0


def test_token_files_of_an_empty_table(spark):
    assert token_files.tokenized(table(spark, {})).count() == 0


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    page = (
        "<html><head><title>x</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
        "<article><h1>Head {0}</h1><p>First  <b>bo</b>ld &amp; {0}<br>line<p>Second {0}</p><form>Mail</form></article>"
        "<div class='comments'><p>Reader {0} says a lot more than the article does, again and again</p></div><footer>End</footer>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(8, None, None), (9, "x", "plain"), (10, "http://b.example", "")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i} First bold & {i} line Second {i}" for i in range(8)} | {8: "", 9: "plain", 10: ""}


def test_main_text_has_headline_and_lead_and_looks_into_wrappers(spark):
    body = "<h1>Head {0}</h1><p class=lead>Lead {0}</p><div class=content><p>" + "Long text {0} " * 20 + "</p></div>"
    pages = {
        "lead": f"<body><p>Same on all pages</p><article>{body}</article></body>",
        "one": "<body><article><h1>Head {0}</h1><p>" + "Long text {0} " * 20 + "</p></article></body>",
        "class": f"<body class='has-sidebar with-header'><nav>Menu</nav><article>{body}</article><div class=comments><p>Reader</p></div></body>",
        "form": "<body><form id=all><div class=menu>Menu</div><div><p>" + "Long text {0} " * 20 + "</p></div></form></body>",
    }
    rows = [(f"{k}{i}", f"http://{k}.example/{i}", page.format(i)) for k, page in pages.items() for i in range(4)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    for i in range(4):
        text = " ".join([f"Long text {i}"] * 20)
        whole = f"Head {i} Lead {i} {text}"
        assert [got[f"{k}{i}"] for k in pages] == [whole, f"Head {i} {text}", whole, text]


@pytest.mark.parametrize("box", ["latest", "recommended", "outro", "x7"])
@pytest.mark.parametrize("article", ["article", 'div class="story"'])
def test_a_changing_box_of_any_name_is_not_the_article(spark, box, article):
    rng = random.Random(12)
    rows, expected = [], {}
    for i in range(12):
        title, first, second, other = (" ".join(words(rng, n)) for n in (5, 60, 40, 12))
        head = f"<header><h1>{title}</h1></header>" if article == "article" else f"<h1>{title}</h1>"
        body = f"<{article}>{head}<p>{first}</p><p>{second}</p></{article.split()[0]}>"
        page = f'<html><body><div class="top">Start Contact</div><div class="page">{body}<div class="{box}"><p>{other}</p></div></div></body></html>'
        rows.append((i, "https://news.example.org/a", page))
        expected[i] = f"{title} {first} {second}"
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == expected


def test_elements_without_a_class_are_not_template(spark, monkeypatch):
    """What most articles hold, but not all, is part of their text: no other element
    occurs in just the same pages."""
    rng = random.Random(13)
    rows, expected = [], {}
    for i in range(20):
        text = " ".join(words(rng, 50))
        inner = f'<div class="quote">{text}</div>' if i % 10 else f"<section>{text}</section>"
        rows.append((i, "https://blog.example.org/", f'<html><body><div>Start Contact</div><div class="text">{inner}</div></body></html>'))
        expected[i] = text
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = lambda: {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert texts() == expected
    monkeypatch.setattr(page_text, "LEAST_CLASS", 1)
    assert texts() != expected


def test_no_source_is_a_block_ahead_or_behind():
    shares = {"a": 7, "b": 5, "c": 1, "d": 1}
    order, taken = mixing.period(shares), Counter()
    for source, block, turn in order:
        assert block == taken[source]
        taken[source] += 1
        assert all(abs(taken[s] - n * (turn + 1) / 14) < 1 for s, n in shares.items())
    assert taken == shares


def test_mixed_documents_keep_all_rows_and_hold_the_shares(spark):
    texts = {i: "x" * 100 for i in range(900)}
    sources = {i: "abc"[i % 3] if i < 890 else None for i in texts}
    docs = table(spark, texts, sources)
    got = mixing.turns(docs, {"a": 2, "b": 1}, block_chars=1_000).collect()
    assert len(got) == 900 and all((r.turn is None) == (r.source not in ("a", "b")) for r in got)
    early = Counter(r.source for r in got if r.turn is not None and r.turn < 30)
    assert early == {"a": 200, "b": 100}
    assert mixing.in_turn(docs, {"a": 2, "b": 1}).columns == docs.columns
    assert mixing.in_turn(docs, {"a": 2, "b": 1}).count() == 900


def test_benchmark_items_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(2)
    items = {i: " ".join(words(rng, n)) for i, n in enumerate([3, 7, 9, 15, 30, 60, 140, 300])}
    docs = {i: " ".join([*words(rng, 50), t.upper() if i % 2 else t, *words(rng, 50)]) for i, t in items.items()}
    long = items[7].split()
    docs |= {50: " ".join(words(rng, 400)), 51: None, 52: " ".join([*long[:200], "new", *long[201:]])}
    bench = spark.createDataFrame([*items.items(), (90, None), (91, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(table(spark, docs), bench).collect()}
    assert got == {(i, i) for i in items} | {(52, 7)}
    assert decontamination.benchmark_passages(table(spark, docs), bench.limit(0)).count() == 0


def test_benchmark_items_with_altered_or_missing_parts_are_found(spark):
    rng = random.Random(9)
    items, docs, expected = {}, {}, set()
    cases = [(16, 2, 0), (16, 0, 2), (39, 5, 0), (59, 10, 0), (59, 0, 10), (700, 125, 0), (700, 0, 125), (59, 14, 0), (700, 150, 0)]
    for i, (n, first, last) in enumerate(cases * 12):
        items[i] = words(rng, n)
        docs[i] = [*words(rng, 40), *items[i][first : n - last], *words(rng, 40)]
        if first + last <= 0.2 * (n - 4):
            expected.add((i, i))
    for i in range(200, 240):
        items[i] = words(rng, 59)
        changed = list(items[i])
        for at in rng.sample(range(59), 2):
            changed[at] = "changed"
        docs[i] = [*words(rng, 40), *changed, *words(rng, 40)]
        expected.add((i, i))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = decontamination.benchmark_passages(table(spark, {i: " ".join(w) for i, w in docs.items()}), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_repeated_passages_are_found_whole(spark):
    rng = random.Random(3)
    shared, short = words(rng, 80), words(rng, 45)
    docs = {i: " ".join([*words(rng, 20 + i), *shared, *words(rng, 30), *short]) for i in range(6)}
    docs |= {10: " ".join(words(rng, 200)), 11: None, 12: "few words"}
    got = {(r.doc_id, r.first_word, r.last_word) for r in repeats.repeated_passages(table(spark, docs)).collect()}
    assert got == {(i, 20 + i, 100 + i) for i in range(6)}


def test_fingerprints_follow_what_texts_share(spark):
    rng = random.Random(4)
    a = words(rng, 200)
    rows = [(" ".join(a), " ".join(a[:150] + words(rng, 50))), (" ".join(a), " ".join(words(rng, 200))), ("x", "x"), (None, ""), ("", "y")]
    f, g = (hashes_only(fingerprint(F.col(c))) for c in "ab")
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(likeness(f, g)).collect()]
    assert 0.5 < near[0] < 0.7 and near[1] < 0.02 and near[2:] == [1, 1, 0]


def test_a_passage_that_very_many_texts_share_is_found_in_each(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    docs = {d: f"a{d} b{d} {shared} c{d}" for d in range(1_200)}
    got = {(r.doc_id, r.first_word, r.last_word) for r in repeats.repeated_passages(table(spark, docs)).collect()}
    assert got == {(d, 2, 62) for d in docs}


@pytest.mark.parametrize(("others", "common"), [(900, 40), (900, 48), (1_100, 48)])
def test_passages_around_a_notice_that_many_texts_share(spark, others, common):
    rng = random.Random(common)
    notice = words(rng, common)
    docs = {d: [*words(rng, 20), *notice, *words(rng, 20)] for d in range(1_000, 1_000 + others)}
    expected = set()
    for pair in range(60):
        before = rng.randint(0, 52 - common)
        shared = [*words(rng, before), *notice, *words(rng, 52 - common - before)]
        for d in (2 * pair, 2 * pair + 1):
            docs[d] = [f"b{d}", *words(rng, 18), f"e{d}", *shared, f"c{d}", *words(rng, 20)]
            expected.add((d, 20, 72))
    got = repeats.repeated_passages(table(spark, {d: " ".join(w) for d, w in docs.items()})).collect()
    assert {tuple(r) for r in got} >= expected and all(r.last_word - r.first_word >= 50 for r in got)
    assert sum(r.doc_id >= 1_000 for r in got) <= others / 100  # only where words agree by chance


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(12)
    pool = [words(rng, rng.randint(30, 130)) for _ in range(12)]
    docs = {d: [w for _ in range(rng.randint(0, 4)) for w in (*words(rng, rng.randint(1, 40)), *rng.choice(pool))] for d in range(60)}
    docs[60] = docs[3] + docs[3]
    seen = Counter(tuple(w[i : i + 50]) for w in docs.values() for i in range(len(w) - 49))
    expected = {(d, i + k) for d, w in docs.items() for i in range(len(w) - 49) if seen[tuple(w[i : i + 50])] > 1 for k in range(50)}
    got = repeats.repeated_passages(table(spark, {d: " ".join(w) for d, w in docs.items()}).repartition(3)).collect()
    assert {(r.doc_id, i) for r in got for i in range(r.first_word, r.last_word)} == expected


def test_repeated_lines_stay_once(spark):
    rng = random.Random(6)
    shared = "\n".join(" ".join(words(rng, 6)) for _ in range(30))
    docs = {i: "\n".join([" ".join(words(rng, 6)), shared, " ".join(words(rng, 6))]) for i in range(5)} | {9: None, 10: "a\nb", 11: ""}
    got = {r.doc_id: r for r in line_dedup.without_repeated_chunks(table(spark, docs)).collect()}
    assert got[0].text == docs[0] and [got[i].text for i in (9, 10, 11)] == ["", "a\nb", ""]
    for i in range(1, 5):
        assert got[i].removed_lines == 30
        own = docs[i].split("\n")
        assert own[0] in got[i].text and own[-1] in got[i].text
        assert len(got[i].text.split("\n")) == len(own) - got[i].removed_lines


def test_repeated_lines_go_up_to_the_edges_of_each_run(spark):
    rng = random.Random(8)
    line = lambda: " ".join(words(rng, 6))
    runs = {n: [line() for _ in range(n)] for n in (1, 2, 3, 4, 6, 10)}
    runs[5] = [line(), "", line(), "", "", "", line()]
    docs, expected = {}, {}
    for n, run in runs.items():
        for copy in range(3):
            before, after = [line(), line()], [line()]
            docs[3 * n + copy] = "\n".join([*before, *run, *after])
            expected[3 * n + copy] = "\n".join([*before, *(run if copy == 0 or n == 1 else []), *after])
    docs |= {50: "x\nx\nx\nx", 51: "x\nx\nx", 52: "y\ny\ny"}
    expected |= {50: "x\nx", 51: "", 52: "y\ny\ny"}
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(table(spark, docs)).collect()}
    assert got == expected


def without_earlier_runs(docs, shortest):
    """Each document without the runs of ``shortest`` lines that stand in an earlier one."""
    seen, out = set(), {}
    for i in sorted(docs):
        lines = docs[i].split("\n")
        runs = [tuple(lines[a : a + shortest]) for a in range(len(lines) - shortest + 1)]
        cut = {a + k for a, run in enumerate(runs) if run in seen for k in range(shortest)}
        seen.update(runs)
        out[i] = "\n".join(x for a, x in enumerate(lines) if a not in cut)
    return out


@pytest.mark.parametrize("shortest", [4, 5, 6, 9])
def test_every_repeated_run_of_the_shortest_length_goes_and_no_shorter_one(spark, shortest):
    rng = random.Random(shortest)
    line = lambda: " ".join(words(rng, 6))
    docs = {}
    for g in range(60):
        run = [line() for _ in range(shortest - 1 + g % 3)]
        for copy in range(3):
            docs[3 * g + copy] = "\n".join([line(), line(), *run, line(), line()])
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(table(spark, docs), shortest).collect()}
    assert got == without_earlier_runs(docs, shortest)


def test_lines_stay_where_no_chunk_repeats(spark, monkeypatch):
    docs = {i: "\n".join(f"line {n}" for n in range(20)) for i in range(3)}
    assert line_dedup.without_repeated_chunks(table(spark, docs), 4).where("text = ''").count() == 2
    whole = line_dedup.chunks
    monkeypatch.setattr(line_dedup, "chunks", lambda docs, window: whole(docs, window).limit(0))
    assert line_dedup.without_repeated_chunks(table(spark, docs), 4).where("removed_lines > 0").count() == 0


def test_quality_model_tells_unseen_junk_apart(spark):
    rng = random.Random(7)
    good = lambda: " ".join(words(rng, rng.randint(20, 90))).capitalize() + "."
    bad = lambda: " ".join(w + rng.choice("#$&") * 3 for w in words(rng, rng.randint(20, 90)))
    texts = {i: bad() if i % 5 == 0 else good() for i in range(600)} | {700: None, 701: ""}
    labels = spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(600)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(table(spark, texts), labels)
    got = {r.doc_id: r.score for r in quality.quality_scores(table(spark, texts), model).collect()}
    unseen = [i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all((got[i] >= 0.5) == (i % 5 != 0) for i in unseen)
    assert all(0 <= got[i] <= 1 for i in (700, 701))
    kept = quality.good_documents(table(spark, texts), model)
    assert kept.columns == table(spark, texts).columns and 470 <= kept.count() <= 482


def test_identifiers_by_format_and_by_context(spark):
    # invented identifiers
    texts = {i: f"Record {i}: please write to {'abcdefgh'[i % 8]}{i}@mail.example.org today" for i in range(20)}
    texts |= {30: "now please write to someone77345 today", 31: "a number 77345991 elsewhere", 32: None}
    texts |= {33: "é +44 20 7946 0958, 10.0.0.255 999.1.1.1; 4111 1111 1111 1111; 4111111111111112; a@b.c@d.e"}
    got = {r.doc_id: r for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert got[30].spans == "email:20:32" and got[30].n_email == 0 and got[30].n_learned == 1
    assert got[31].spans == "" and got[32].spans == ""
    assert got[33].spans == "phone:2:18,ip:20:30,card:42:61,email:81:86"
    assert got[33].base_sha256 == hashlib.sha256(got[33].spans.encode()).hexdigest()


def test_unseen_identifiers_may_outnumber_the_known_and_stand_in_groups(spark):
    # invented numbers
    texts = {i: f"please call me +44 20 7946 09{i:02} today" for i in range(5)}
    new = {10 + i: f"030 {100 + i} 45{i:02}" for i in range(20)} | {40: "DE89 3704 0044 0532 0130 00", 41: "(030) 555 1234", 42: "03055512"}
    texts |= {i: f"please call me {n} today" for i, n in new.items()}
    got = {r.doc_id: r.spans for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert {i: got[i] for i in new} == {i: f"phone:15:{15 + len(n)}" for i, n in new.items()}


def test_numbers_that_look_otherwise_speak_against_a_context(spark):
    # invented numbers: few phone numbers among order numbers, dates and prices
    rng = random.Random(1)
    other = [lambda: str(rng.randint(10**5, 10**8)), lambda: f"20{rng.randint(10, 25)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}", lambda: f"{rng.randint(1000, 99999)}.50"]
    texts = {i: f"please see number +44 20 7946 09{i:02} today" for i in range(5)}
    texts |= {10 + i: f"please see number {other[i % 3]()} today" for i in range(300)}
    got = {r.doc_id: r for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert [i for i, r in got.items() if r.spans] == [i for i in got if i < 5] and not any(r.n_secret for r in got.values())


def test_secrets_are_found_where_they_are_assigned(spark):
    # invented credentials
    texts = {i: f'config with token = "{hashlib.sha1(str(i).encode()).hexdigest()}" inside' for i in range(8)}
    texts |= {20: "API_KEY=abcd1234efgh5678", 21: "the token of 12345678 friends", 22: "password: a@b.example"}
    got = {r.doc_id: r for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert all(got[i].secrets == "21:61" and got[i].spans == "" for i in range(8))
    assert (got[20].secrets, got[21].secrets, got[22].secrets, got[22].spans) == ("8:24", "", "", "email:10:21")


def test_repeated_ids_keep_their_own_identifiers(spark):
    # invented numbers
    rows = [(i, f"please call me +44 20 7946 09{i:02} today") for i in range(5)] + [(None, "please call me 030 1234 5678 today"), (3, "nothing here, please call me 1 today")]
    got = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.spans) for r in got if r.doc_id in (None, 3)) == [(-1, "phone:15:28"), (3, ""), (3, "phone:15:31")]


def test_identifiers_are_counted_by_their_kind(spark):
    # made-up identifiers: none, one kind only, and different numbers of each
    mail, ip, card, phone = "a.b@mail.example", "10.0.0.7", "4111 1111 1111 1111", "+49 30 1234567"
    texts = {0: "none", 1: f"{mail}, {mail}", 2: f"at {card}", 3: f"{ip}; {ip}; {ip}; {phone}; {phone}; {mail}"}
    got = personal_data.personal_data(table(spark, texts)).collect()
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got}
    assert counts == {0: (0, 0, 0, 0), 1: (2, 0, 0, 0), 2: (0, 0, 1, 0), 3: (1, 3, 0, 2)}
