"""Each document operator against a plain version, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import decontamination, edit_fingerprints, html_text, language, language_model, near_dups
from lodestar.llm import packing, quotations, secrets, toxicity

SCHEMA = "doc_id long, text string, lang string, text_key string"
rng = np.random.default_rng(3)
WORDS = [f"w{i}" for i in range(400)]


def prose(n: int) -> list[str]:
    return list(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, repeated rows, nulls, empty, blank and long texts, and a
    column whose name an operator uses itself."""
    base = prose(120)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:60], "new", *base[60:]]), None, "", " \n ", "Ab c",
             " ".join(prose(9000)), " ".join(base[:100] + prose(20)), "Émile et ç", " ".join(base[5:])]
    out = [(i, t, "en", "x") for i, t in enumerate(texts)]
    return [*out, out[2], (None, texts[0], None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, empty, rows):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        if i is not None:
            sets[i] = {tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_dups.near_duplicates(docs, shingle_words=4).collect()
    assert len(found) == len(rows)
    assert all((r.component_id, r.n_shingles) == (group[r.doc_id], len(sets[r.doc_id])) for r in found if r.doc_id is not None)
    assert [r.kept for r in found if r.doc_id is None] == [False]
    assert near_dups.near_duplicates(empty).count() == 0


def test_contamination_equals_window_search(spark, docs, empty, rows):
    base = rows[0][1].split()
    items = [(1, " ".join(base[30:55])), (2, "ab C!"), (3, None), (10, " ".join(base[40:50])), (10, " ".join(base[40:50]))]
    windows = {1: [base[k:k + 10] for k in range(30, 46)], 2: [["ab", "c"]], 10: [base[40:50]]}
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in decontamination.find_contamination(docs, bench).collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").lower())
        hits = {(i, k, len(x)) for i, ws in windows.items() for x in ws for k in range(len(w)) if w[k:k + len(x)] == x}
        assert r.n_words == len(w) and r["items"] == sorted({str(i) for i, _, _ in hits})
        assert r.n_hit == len({p for _, k, n in hits for p in range(k, k + n)})
    assert decontamination.find_contamination(empty, bench).count() == 0
    assert decontamination.find_contamination(docs, bench.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0


def test_secrets_equal_a_plain_scan(spark):
    # The credentials are made up for the test.
    texts = ["é password: abc123 x", "secret:token:abcdef", "TOKEN = 'zzzzzzzz' " + "0af" * 9, "AKIA" + "Q" * 16, "AKIA12", None, "", "api_key=short"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for r in secrets.find_secrets(df).collect():
        expected = [("assign", m.start(), m.end()) for m in plain.finditer(r.text or "") if len(m[2]) >= 6]
        expected += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]{16,}", r.text or "")]
        expected += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]{24,}", r.text or "")]
        assert [(s.kind, s.start, s.end) for s in r.spans] == sorted(expected, key=lambda s: s[1])
    masked = secrets.redact_secrets(df.selectExpr("*", "'s' AS source", "99L AS n_chars")).orderBy("doc_id").collect()
    assert masked[0].text == "é [SECRET] x" and masked[0].n_chars == 12
    assert masked[4].text == "AKIA12" and masked[4].n_chars == 99 and masked[5].text is None


def test_no_part_of_a_private_key_survives(spark):
    # The keys are random letters made up for the test.
    lines = ["".join(rng.choice(list("ABCxyz019+/"), 64)) for _ in range(2000)] + ["Qw7/k9=="]
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C\n\n"
    keys = [sep.join([first, *lines, *end]) for sep in ("\n", "\r\n", "\\n", " ", "\n> ") for end in ([last], [])]
    keys += [f"{first}\n{fields}" + "\n".join(lines), first + "\n" + "\n".join([*lines[:3], "Qw7k"]), first]
    texts = [f"My key: {key}\nThanks for the help." for key in keys] + [f"{keys[1]}\nand {keys[0]} end"]
    df = spark.createDataFrame([(i, t, "en", "s", 9) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    found = [r.text for r in secrets.redact_secrets(df).orderBy("doc_id").collect()]
    assert found == ["My key: [SECRET]\nThanks for the help."] * len(keys) + ["[SECRET]\nand [SECRET] end"]


def test_packing_round_trip(docs, empty, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(path).encode
    packed = packing.pack_documents(docs, path, keep_ids=True).toPandas()
    for i, text, *_ in rows[:-2]:
        own = packed[packed.doc_id == i].drop_duplicates("piece").sort_values("piece")
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(own.ids) == ids
        assert all(zlib.crc32(x) == c for x, c in zip(own.ids, own.ids_crc32)) and (own.length.iloc[1:] == 2048).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert packing.pack_documents(empty, path).count() == 0


def test_both_encoders_give_the_same_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(path).encode
    texts = ["a  b", " a", "a ", "it's 42%\n\n ok", "x<|endoftext|>y <|endoftext|> z", "", "é ü z", "a\0 b", "'tis we'll o'clock",
             "ab" * 200_000, " " * 200_000 + "x", "\n" * 200_000, "?!" * 100_000]
    alphabet = list("aZéж 1.',!\n\r\t_²́\u3000s\u200b😀")
    texts += ["".join(rng.choice(alphabet, 12)) for _ in range(5000)]
    for text, ids in zip(texts, packing.token_encoder(path)(texts)):
        assert ids == np.array(encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text[:50]


def test_toxicity_on_held_out_rows(spark, empty):
    texts = [" ".join([*prose(40), *(["awful"] if i % 4 == 0 else [])]) for i in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.range(300).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    model = toxicity.train_toxicity(df, labels)
    scored = toxicity.score_toxicity(df, model).filter("doc_id >= 300").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in scored]) > 0.95
    assert toxicity.score_toxicity(empty, model).count() == 0
    assert toxicity.drop_toxic(df, model).filter("doc_id % 4 = 0").count() < 10


def test_language_on_held_out_rows(spark):
    sounds = {"aa": ["lor", "mip", "tas"], "bb": ["zug", "wek", "quo"]}
    text = lambda lang: " ".join("".join(rng.choice(sounds[lang], 2)) for _ in range(30))
    data = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    model = language.train_language(spark.createDataFrame(data[:150], "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([*data[150:], (900, None, None), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predict_language(unseen, model).collect()}
    assert found.pop(900) == found.pop(901) == "und"
    assert np.mean([found[i] == lang for i, _, lang in data[150:]]) > 0.95


def test_language_model_is_a_distribution(docs, rows):
    counts = language_model.count_tokens(docs)
    v = language_model.read_vocabulary(counts)
    assert v.tokens == sum(len((t or "").split()) + 1 for _, t, *_ in rows)
    model = language_model.train_language_model(docs, v)
    h = np.repeat(rng.normal(size=(1, language_model.HIDDEN)).astype(np.float32), language_model.HEAD + 1, axis=0)
    assert np.exp(model.log_probabilities(h, np.arange(language_model.HEAD + 1))).sum() == pytest.approx(1, abs=1e-3)
    scores = language_model.score_documents(docs, counts, v, model).collect()
    assert len(scores) == len(rows) and all(r.n_known == r.n_tokens and r.score < 0 for r in scores)


def test_language_model_keeps_every_token_between_passes(docs):
    v = language_model.read_vocabulary(language_model.count_tokens(docs))
    kept = np.concatenate([np.frombuffer(r.ids, np.int16) for r in language_model._encoded(docs, v).collect()])
    expected = np.zeros(language_model.HEAD + 1, int)
    np.add.at(expected, v.ids, v.counts)
    assert len(kept) == v.tokens and (np.bincount(kept, minlength=len(expected)) == expected).all()


def test_language_model_learns_from_every_document(spark):
    """Only the last 300 of 3,300 documents, in the order of their hashed ids, have two words that alternate."""
    ids = [r.id for r in spark.range(3300).orderBy(F.xxhash64("id"), "id").collect()]
    texts = [(i, "other" if n < 3000 else "left right " * 500) for n, i in enumerate(ids)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    counts = language_model.count_tokens(df)
    v = language_model.read_vocabulary(counts)
    model = language_model.train_language_model(df, v)
    tried = spark.createDataFrame([(1, "left right " * 50), (2, "left left right right " * 25)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_documents(tried, counts, v, model).collect()}
    assert score[1] > score[2] + 20


def test_main_text_of_pages():
    page = ("<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class='site-footer'>f</div><article><header><h1>A &amp; B</h1>"
            "</header><p>One\n two<br>three<p>Four <b>five</b></article><div id=comments><p>me too</p></div></body>")
    assert html_text.extract(page, "body>article") == "A & B\n\nOne two three\n\nFour five"
    assert html_text.extract(page, None) == html_text.extract(page, "body>div.gone")
    assert html_text.extract(None, "body") == html_text.extract("", None) == ""


def test_headings_and_leads_beside_the_running_text_stay(spark):
    inner = "<h1>Title</h1><p>Lead</p><div class=body><p>" + "long text " * 50 + "</p></div>"
    shells = ["<article>{}</article>", "<main><div><article>{}</article></div></main>", "<div class=page>{}</div>", "{}"]
    pages = [(i, f"http://h{i}.example/", f"<body><nav>Home</nav>{shell.format(inner)}<footer>f</footer></body>") for i, shell in enumerate(shells)]
    found = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["Title\n\nLead\n\n" + ("long text " * 50).strip()] * len(shells)


def test_pages_built_of_divs_lose_their_menus_and_side_columns(spark):
    article = "<h1>Title {0}</h1><p>Lead {0}</p><div class=text><p>" + "long text " * 50 + "</p></div>"
    page = "<body><div class=top><a href=/>Home</a> Menu</div>{}<div class=right>Weather and more</div><div class=copy>(c) 2020</div></body>"
    pages = [(i, f"http://h{i % 2}.example/{i}", page.format(("<div class=page>{}</div>" if i % 2 else "{}").format(article.format(i)))) for i in range(6)]
    pages += [(6, "http://h0.example/6", None), (7, "http://h0.example/7", "<p>Other layout")]
    found = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\nLead {i}\n\n" + ("long text " * 50).strip() for i in range(6)} | {6: "", 7: "Other layout"}
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_broken_pages_are_read_in_linear_time():
    for tag in ("<b>", "<div>", "<p><a href=x>", "</i><i>"):
        page, start = tag * (1_000_000 // len(tag)) + "end", time.monotonic()
        assert html_text.extract(page, html_text.main_path(list(html_text.text_blocks_of(page)))) == "end"
        assert time.monotonic() - start < 30, tag


def test_without_languages_every_text_is_unknown(spark, docs, empty):
    assert language.predict_language(empty, language.train_language(empty)).count() == 0
    model = language.train_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {tuple(r)[1:] for r in language.predict_language(docs, model).collect()} == {("und", 0.0, False)}


def test_edit_fingerprints(docs, spark):
    a, b = "".join(rng.choice(list("abcdefgh "), 3000)), "".join(rng.choice(list("abcdefgh "), 3000))
    prints = edit_fingerprints.fingerprints([a, a, a[:1500] + "x" + a[1500:], b, ""])
    near = edit_fingerprints.likeness(prints[[0, 0, 0]], prints[[1, 2, 3]])
    assert near[0] == 1 and near[1] > 0.7 and near[2] < 0.2
    assert edit_fingerprints.edited_likeness(docs).count() == docs.count()
    texts = spark.createDataFrame([(1, a), (2, b), (3, a[:2990] + a[2991:]), (4, a)], "doc_id long, text string")
    groups = edit_fingerprints.edit_groups(edit_fingerprints.fingerprint_documents(texts)).collect()
    assert {r.doc_id: r.group for r in groups} == {1: 1, 2: 2, 3: 1, 4: 1}


def test_quoted_messages_are_linked(spark):
    # The messages are made up for the test.
    mail = [(1, 0, "a", "Lunch today?\nAt noon."), (1, 1, "b", "Yes!\n> lunch  today?"), (1, 2, "a", "Good.\n> Yes!\n>> Lunch today?"),
            (1, 3, "c", "Else\n> never said"), (None, 4, "c", None), (2, 1, "d", "> Lunch today?")]
    df = spark.createDataFrame(mail, "thread_id long, message_id long, author string, text string")
    found = {(r.thread_id, r.message_id): (r.reply_to, r.root, r.depth, r.text) for r in quotations.link_quotations(df).collect()}
    assert found == {(1, 0): (None, 0, 0, "Lunch today?\nAt noon."), (1, 1): (0, 0, 1, "Yes!"), (1, 2): (1, 0, 2, "Good."),
                     (1, 3): (None, 3, 0, "Else"), (None, 4): (None, 4, 0, ""), (2, 1): (None, 1, 0, "")}


def test_long_conversations_reach_their_root(spark):
    answers = spark.range(1, 40).selectExpr("7L AS thread_id", "id AS message_id", "id - 1 AS reply_to")
    answers = answers.union(spark.createDataFrame([(8, 5, 2), (8, 6, 2), (8, 9, 6)], answers.schema))
    found = {(r.thread_id, r.message_id): (r.up, r.depth) for r in quotations.conversation_roots(answers).collect()}
    assert found == {(7, i): (0, i) for i in range(1, 40)} | {(8, 5): (2, 1), (8, 6): (2, 1), (8, 9): (2, 2)}
    assert quotations.conversation_roots(answers.limit(0)).count() == 0


def test_one_insertion_barely_changes_a_fingerprint():
    texts = [" ".join(prose(int(n))) for n in rng.integers(20, 700, 300)]
    at = [int(rng.integers(len(t))) for t in texts]
    prints = edit_fingerprints.fingerprints(texts + [t[:i] + "x" + t[i:] for t, i in zip(texts, at)])
    assert np.mean(edit_fingerprints.likeness(prints[:300], prints[300:]) >= 0.8) >= 0.99


def test_edited_texts_take_the_start_of_the_next_document(docs, rows):
    order = sorted({(r[0], r[1] or "") for r in rows if r[0] is not None})
    found = {r.doc_id: r for r in edit_fingerprints.edited_likeness(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        own, changed, after = edit_fingerprints.fingerprints([text, edited, following])
        assert (found[doc_id].n_chars, found[doc_id].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert [found[doc_id].near_edited, found[doc_id].near_next] == [edit_fingerprints.likeness(own[None], x[None])[0] for x in (changed, after)]
