from loxlake.llm.url_filter import Rule, judge_urls, sample_addresses, train_url_model, unwanted_chance

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block")]


def test_rules_hosts_and_paths(spark):
    urls = {"https://A.Example.NET/en/x?y=/de/#z": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://example.net/de/1#top": ("example.net", "/de/1", "net/", "block"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
            "x://example.com/de/a://b/": ("example.com", "/de/a://b/", "example.com/de/", "block"),
            "http://other.net": ("other.net", "", None, "allow"),
            "example.com/de/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = [(i, url, "extra") for i, url in enumerate(urls)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    assert {r.page_id: tuple(r)[1:5] for r in got} == dict(enumerate(urls.values()))
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []


def test_held_out_accuracy():
    weights = train_url_model()
    held_out = sample_addresses(seed=77)
    right = sum((unwanted_chance(host, path, weights) >= 0.5) == unwanted for host, path, unwanted in held_out)
    assert right / len(held_out) > 0.95
    for host in ("www.cheap-medicines-pills.com", "bigcasino.org", "ads.tracker-host.net"):
        assert unwanted_chance(host, "/en/12", weights) > 0.5
    for host in ("blog.smithson.example.org", "www.dictionary.com", "m.railways.example.net"):
        assert unwanted_chance(host, "/en/12", weights) < 0.5


def test_addresses_that_differ_only_in_their_path():
    weights = train_url_model()
    for host in ("blog.example.org", "www.smithson.com", "city-library.net"):
        for path in ("/online-casino/free-spins", "/en/cheap-viagra-pills", "/2024/best-poker-bonus.html"):
            assert unwanted_chance(host, path, weights) > 0.5, (host, path)
        for path in ("", "/en/12", "/online-courses/free-lessons", "/en/cheerful-village-walks", "/2024/best-poetry-books.html"):
            assert unwanted_chance(host, path, weights) < 0.5, (host, path)


def test_the_end_of_a_long_path_counts():
    weights, start = train_url_model(), "/en" * 800
    assert unwanted_chance("a.example", start + "/casino", weights) > unwanted_chance("a.example", start + "/garden", weights)
