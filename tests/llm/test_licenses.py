from galecast.llm.licenses import NOTICES, PHRASES, license_spans
from tests.llm.test_contamination import split

TEXTS = [
    "Licensed under CC BY 4.0. cc-by CC BY cc by", "GNU General Public License, All rights reserved. all Rights Reserved", "general public", "ccby cc é by",
    "x " * 50 + "This work is licensed under the GNU General Public License, version 3.",
    "Permission is hereby granted, free of charge, to any natural person obtaining a copy of this software and associated documentation files",
    "Licensed under the Apache License, Version 2.0. " * 3, None, "", "cc", "by cc",
]


def test_phrases_equal_a_plain_search_and_notices_may_differ(spark, odd_documents, clashing_documents, no_documents):
    documents = spark.createDataFrame([(k, text) for k, text in enumerate(TEXTS)], "doc_id long, text string")
    rows = license_spans(documents.union(documents.limit(2))).collect()
    expected = set()
    for k, text in enumerate(TEXTS):
        words = split(text)
        for label, phrase in PHRASES:
            parts = phrase.split()
            expected |= {(k, label, at, at + len(parts)) for at in range(len(words)) if words[at:at + len(parts)] == parts}
    assert sorted((r.id, r.label, r.start, r.stop) for r in rows if r.exact) == sorted(expected)
    notices = {(r.id, r.label) for r in rows if not r.exact}
    assert notices == {(4, "gpl"), (5, "mit"), (6, "apache")}
    assert sum(r.id == 6 for r in rows) == 3
    assert license_spans(no_documents).count() == 0
    assert license_spans(odd_documents).count() == license_spans(clashing_documents).count() == 0


def test_a_changed_word_costs_no_notice(spark):
    texts = []
    for label, notice, key in NOTICES:
        words = notice.split()
        for at in range(len(words) + 1):
            texts.append((label, f"so {' '.join(words[:at])} new {' '.join(words[at:])} it is"))
        if len(words) > 5:
            texts += [(label, f"so {' '.join(words[:at])} new {' '.join(words[at + 1:])} it is") for at, word in enumerate(words) if word != key and at not in (words.index(key or words[0]) - 1, words.index(key or words[0]) + 1)]
    texts += [("", "licensed under the mozilla public license version 2 0"), ("", "released under the terms of a license"), ("", "this work is licensed under the sun")]
    found = {}
    documents = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    for row in license_spans(documents).where("not exact").collect():
        found.setdefault(row.id, set()).add(row.label)
    assert [text for k, (label, text) in enumerate(texts) if found.get(k, set()) != ({label} - {""})] == []
