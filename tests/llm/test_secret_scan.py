"""Secret scan on made-up texts and credentials."""

import random

from pyspark.sql import functions as F

from riskharbor.llm import secret_scan


def test_scan_removes_false_alarms(spark):
    rng = random.Random(4)
    words = ["inter", "nation", "organi", "compati", "ability", "respons", "character", "isation"]
    rows = []
    for i in range(120):
        plain = "".join(rng.choice(words) for _ in range(4))
        key = "".join(rng.choice("0123456789abcdef") for _ in range(32))
        rows.append((i, f"{' '.join(words)} the {plain} is known, password {key} here", "notes"))
    documents = spark.createDataFrame([*rows, (500, None, None), (501, "", "notes")], "doc_id long, text string, source string")
    found = secret_scan.find_candidates(documents)
    assert found.count() == 240
    labelled = found.filter("doc_id < 60").withColumn("secret", F.col("value").rlike("^[0-9a-f]{32}$"))
    judged = secret_scan.scan(documents, labelled).filter("doc_id >= 60").collect()
    assert len(judged) == 120 and all(r.secret == any(c.isdigit() for c in r.value) for r in judged)
    one_kind = secret_scan.scan(documents, labelled.filter("secret"))
    assert one_kind.filter("not secret").count() == 0
    assert secret_scan.scan(documents.limit(0), labelled).count() == 0
