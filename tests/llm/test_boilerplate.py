import random

from galecast.llm.boilerplate import drop_boilerplate


def test_lines_on_many_sites_are_removed(spark, odd_documents, clashing_documents, no_documents):
    made = random.Random(2)
    rows = []
    for k in range(600):
        lines = [made.choice(["menu", " menu ", "menu\r", "footer", "", "  ", "\t"])] + [f"line {made.randint(0, 300) ** 2 // 300}" for _ in range(6)]
        rows.append((k % 590, "\n".join(lines), f"site{made.randint(0, 60)}"))
    rows += [(1000, None, "site1"), (1001, "", None), (None, "menu\nown", "site1"), (None, "menu\nown", "site1")]
    sites = {}
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
    wide = {line for line, on in sites.items() if line and len(on - {None}) >= 12}
    expected = []
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if line.strip() not in wide]
        expected.append((doc, text if len(kept) == len(lines) else "\n".join(kept), len(lines) - len(kept)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert wide and len(wide) < len(sites) / 2
    assert sorted(map(tuple, drop_boilerplate(documents, 12).collect()), key=str) == sorted(expected, key=str)
    for odd in (odd_documents, clashing_documents):
        unchanged = sorted([(r.doc_id, r.text, 0) for r in odd.collect()], key=str)
        assert sorted(map(tuple, drop_boilerplate(odd, 5).collect()), key=str) == unchanged
    assert drop_boilerplate(no_documents).count() == 0
