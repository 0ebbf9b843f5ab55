"""Secret scan: held-out made-up findings, and redaction."""

import numpy as np

from tidemark.llm import secret_scan as scan


def test_forest_separates_findings_it_has_not_seen():
    forest = scan.fit(scan.starter_findings(seed=1))
    new = scan.starter_findings(each=60, seed=2)
    scores = np.mean([t.predict(np.array([scan.features(v, b[-48:], a[:24]) for b, v, a, _ in new])) for t in forest], axis=0)
    label = np.array([y for *_, y in new], bool)
    assert (scores[label] >= 0.5).mean() > 0.95 and (scores[~label] >= 0.5).mean() < 0.05


def test_secrets_are_blanked_and_the_rest_stays(spark):
    forest = scan.fit(scan.starter_findings())
    key = "q7Rz0Kp2Xw9Lm4Tv8Bn1Yc6D"  # made up for the test
    rows = [(1, f'é set token = "{key}" now, password={key[::-1]}', "a"), (2, "commit 0123456789abcdef0123456789abcdef01234567", "b"), (3, None, None), (3, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, candidates string")
    found = scan.scan(docs, forest, into="found")
    texts = [r.text for r in scan.redacted(found, found="found").collect()]
    assert texts == ['é set token = "[SECRET]" now, password=[SECRET]', rows[1][1], None, ""]
    assert [len(r.found) for r in found.collect()] == [2, 1, 0, 0]
    assert scan.scan(docs.limit(0), forest).count() == 0


def test_values_of_any_signs_and_length_are_found(spark):
    # All credentials here are made up for the test.
    texts = ['login password="S3cure!Pass#24" ok', "db_password: k9#x, next", "api_key = QwJrTzLmXvBnPkHsGdFc", "The password is Tr0ub4dor&3.",
             "Note: the secret garden opens at 10:30, see https://a.org/b", "password: required, token = None"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = scan.redacted(scan.scan(docs, scan.fit(scan.starter_findings()))).orderBy("doc_id")
    assert [r.text for r in clean.collect()] == ['login password="[SECRET]" ok', "db_password: [SECRET], next", "api_key = [SECRET]", "The password is [SECRET].", *texts[4:]]
