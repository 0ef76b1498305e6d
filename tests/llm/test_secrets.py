import hashlib
import random
import string

from driftwatch.llm.secrets import find_secrets

SCHEMA = "doc_id long, text string, spans int"


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA)
    return [r for r in find_secrets(docs).orderBy("doc_id").collect()]


def test_patterns(spark):
    # All credentials here are made up for the test.
    texts = [
        None, "",
        "Ünï pass: PASSWORD = 'abcd1234'; token:short",
        "password=token:abcdefghij",  # the first match fails and takes the word with it
        "key AKIAABCDEFGHIJKL and AKIAABC, hash " + "0123456789abcdef" * 2 + "0123456789abcdeF" * 2,
        "api_key=\"" + "a1" * 16 + "\"",
    ]
    found = scan(spark, texts)
    assert [r.spans for r in found] == [
        "", "", "assign:10:30", "", "access:4:20,hex:39:86", "assign:0:41,hex:9:41"]
    assert [(r.n_assign, r.n_access, r.n_hex) for r in found][2:] == [(1, 0, 0), (0, 0, 0), (0, 1, 1), (1, 0, 1)]
    assert all(r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest() for r in found)


def test_novel_strings_near_sensitive_words(spark):
    # A random string made up for the test.
    key = "".join(random.Random(2).choices(string.ascii_letters + string.digits, k=40))
    texts = [f"Authorization Bearer {key}\n", f"the ticket number is {key}",
             "credential for configurationRepositoryManager getElementByIdentifierService",
             f"credential {key} was sent; again {key}"]
    found = scan(spark, texts)
    assert [r.n_novel for r in found] == [1, 0, 0, 2]
    assert found[0].spans == f"novel:21:{21 + 40}"
    assert found[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_long_random_strings_and_key_files(spark):
    # Random strings made up for the test.
    base64 = string.ascii_letters + string.digits + "+/"
    rng = random.Random(4)
    lines = ["".join(rng.choices(base64, k=64)) for _ in range(24)]
    token = "".join(rng.choices(base64, k=1500))
    path = "/".join(["customer", "settings", "profile", "history"] * 40)
    pem = "-----BEGIN PRIVATE KEY-----{0}" + "{0}".join(lines) + "{0}-----END PRIVATE KEY-----"
    texts = [pem.format("\n"), pem.format("\\n"), f"bearer {token}", f"bearer {path}", f"credential {token[:90]} " * 5]
    assert [r.n_novel for r in scan(spark, texts)] == [24, 24, 1, 0, 5]


def test_no_rows(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
