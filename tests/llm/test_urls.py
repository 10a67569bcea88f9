import random

import pytest

from melodex.llm import urls
from melodex.llm.queries import URL_RULES

CASES = {
    "http://A.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
    "http://x.net": ("x.net", "", None, None),
    "http://notexample.com/de/a": ("notexample.com", "/de/a", None, None),
    "http://w.example.com/de/a": ("w.example.com", "/de/a", "example.com/de/", "block"),
    "ftp://a.org/fr/#top": ("a.org", "/fr/", "org/fr/", "allow"),
    "http://a.org?u=http://b.net/": ("a.org", "", None, None),
    "x://É.org/fr": ("É.org", "/fr", None, None),
    "no scheme.net/": ("", "", None, None),
    "": ("", "", None, None),
    "://": ("", "", None, None),
    None: ("", "", None, None),
    "http://a.com/" + "long/" * 20000: ("a.com", "/" + "long/" * 20000, None, None),
}


def test_parts_and_rules(spark):
    rows = [(i, u, "x", "x") for i, u in enumerate(CASES)] + [(0, "http://A.Example.NET/en/x", "x", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, gram string, host string")
    found = urls.judge_urls(pages, URL_RULES).collect()
    assert len(found) == len(rows)
    want = list(CASES.values())
    for r in found:
        host, path, rule, verdict = want[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert urls.judge_urls(pages.where("false"), URL_RULES).count() == 0


def test_models_judge_urls_without_a_rule(spark):
    """Hosts of two kinds, most with a rule; the models tell the kinds apart on the others."""
    rng = random.Random(4)

    def url(kind, ruled):
        name = "".join(rng.choices(["news", "blog", "site"] if kind else ["xxx", "casino", "win"], k=3))
        page = rng.choice(["article", "story"] if kind else ["bonus", "jackpot"])
        return f"https://{name}{rng.randrange(99)}.{('good' if kind else 'bad') if ruled else 'other'}/{page}"

    kinds = [(i, i % 2, i % 5 > 0) for i in range(1500)]
    pages = spark.createDataFrame([(i, url(k, ruled)) for i, k, ruled in kinds], "page_id long, url string")
    rules = [urls.Rule("allow", "good"), urls.Rule("block", "bad")]
    found = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    free = [(k, found[i]) for i, k, ruled in kinds if not ruled]
    assert all(r.rule is None for _, r in free)
    assert sum((r.verdict == "allow") == k for k, r in free) / len(free) > 0.97


def test_scores_follow_the_longest_known_context(spark):
    counts = spark.createDataFrame([(urls_gram("aab"), 3, 1), (urls_gram("aac"), 1, 3)], "gram int, allow long, block long")
    ratios = {r.gram: r.ratio for r in urls._ratios(counts).collect()}
    assert ratios[urls_gram("aab")] == pytest.approx(-ratios[urls_gram("aac")])
    assert ratios[urls_gram("aab")] > 0


def urls_gram(letters):
    return sum((ord(c) - 96) * 32**i for i, c in enumerate(reversed("a" + letters)))
