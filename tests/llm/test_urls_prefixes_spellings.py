"""URL rules, conversation prefixes and spelling variants against brute force on small rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from creditflow.llm.prefix_trie import prefix_trie, trie_report
from creditflow.llm.spellings import LETTERS, letter_runs, spelling_forms, word_counts
from creditflow.llm.url_rules import judge_pages

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("Example.ORG", "/en/12", "allow"),
    ("a.b", "/x", "block"),
    ("b", "/x/y", "allow"),
]


def _judged(url):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), parts[1]) if parts else ""
    path = parts[2] if parts else ""
    fits = [
        (len(h + p), len(h), v == "block", h.lower() + p, v)
        for h, p, v in RULES
        if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    return (host, path, *max(fits)[3:]) if fits else (host, path, None, "allow")


def test_every_url_gets_the_longest_rule(spark):
    urls = [
        None, "", "no scheme/org/", "http://", "http://org", "http://org/", "https://ORG/?q=/es/", "http://notorg/",
        "http://www.example.org/es/a", "http://example.org/en/1", "http://example.org/en/123#x", "http://example.org/en/2",
        "http://example.org?x=http://b/x/y", "http://É.example.org/es/", "http://c.a.b/x/y", "http://a.b/x", "x://b/x/y/" + "z" * 100_000,
        "http://a.b\n/x", "http://example.org//es/",
    ]
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_pages(pages, rules).collect()}
    assert got == {i: _judged(u) for i, u in enumerate(urls)}
    assert judge_pages(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_pages(pages, rules.limit(0), "block").collect()} == {"block"}


def test_url_rules_use_sql_functions_only(spark):
    pages = spark.createDataFrame([(1, "http://a.b/x")], "page_id long, url string")
    rules = spark.sql("SELECT 'a.b' AS host, '/' AS path, 'block' AS verdict")
    plan = judge_pages(pages, rules)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def _trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return Counter(rows)


@pytest.mark.parametrize("shard_nodes", [1, 12, 1000])
def test_trie_equals_brute_force(spark, monkeypatch, shard_nodes):
    # Made-up turns: few different ones, so that conversations share beginnings.
    pick = random.Random(3)
    conversations = {c: [(pick.choice(["user", ""]), pick.choice(["hi  there", "", "a b c"])) for _ in range(pick.choice([0, 1, 2, 5]))] for c in range(60)}
    conversations |= {c: [("user", "the same")] * 4 for c in range(100, 160)}
    conversations[-5] = [("user", "long " * 20_000)] * 40
    rows = [(c, t if t else None, r or None, x or None, 7) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    monkeypatch.setattr("creditflow.llm.prefix_trie.prefix_trie", lambda a, b: prefix_trie(a, b, shard_nodes))
    assert Counter(map(tuple, trie_report(turns, ids).collect())) == _trie(conversations)


def test_trie_without_conversations_is_empty(spark):
    none = spark.createDataFrame([(None, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    assert trie_report(none).count() == 0


def _forms(counts):
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])

    around = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and near(w, v)] for w in counts}
    best = {w: min(around[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("largest_family", [2, 20_000])
def test_spelling_forms_equal_brute_force(spark, largest_family):
    pick = random.Random(5)
    words = {"".join(pick.choices("abé", k=pick.choice([1, 2, 5, 6, 7]))) for _ in range(500)} | {"z" * 3000, "z" * 3001, "aaaaaa", "aaaaa"}
    counts = {w: pick.choice([5, 5, 25, 200, 1000]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling_forms(table, largest_family=largest_family).collect()}
    assert got == _forms(counts)
    assert any(form != root for form, root, *_ in got.values() if form)


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    texts = [None, "", "Éclair éclair ÉCLAIR eclair", "lengthy LENGTHY, lengthy-lengthy\nlengthy x" * 3, "ÿýþðñ÷øõ" * 2]
    docs = spark.createDataFrame([(t, "w", 3) for t in texts], "text string, word string, n int")
    lower = lambda t: re.sub("[A-Z]", lambda c: c[0].lower(), t)
    expected = Counter(w for t in texts if t for w in LETTERS.findall(lower(t)))
    got = word_counts(docs, min_length=1, min_count=1)
    assert {r["word"]: r["n"] for r in got.collect()} == expected
    assert spelling_forms(word_counts(docs.limit(0))).count() == 0
    monkeypatch.setattr("creditflow.llm.spellings.PIECE", 4)
    assert [w for words in letter_runs(texts[3]) for w in words] == LETTERS.findall(texts[3])
