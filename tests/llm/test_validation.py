"""Numbers that are no personal data stay, long texts are scanned in time, and no bucket of near
copies is taken for another.  All values are made up for the tests."""

import time

from payrisk.llm import near_copies, pii, secret_scan


def test_only_valid_card_numbers_change(spark):
    kept = "at 1700000000000, ISBN 9780306406157, order 4111 1111 1111 1112"
    rows = spark.createDataFrame([(1, kept), (2, "card 4111 1111 1111 1111"), (3, "4111111111111111")], "doc_id long, text string")
    first, second, third = (r.text for r in pii.pseudonymize(rows, "k").orderBy("doc_id").collect())
    assert first == kept
    for text in (second[5:], third):
        digits = [int(c) for c in text if c.isdigit()]
        assert len(digits) == 16 and digits != [4] + [1] * 15
        assert (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def test_long_texts_without_spaces():
    start = time.time()
    for piece in ("pin=", "password=abcdef ", 'pin="', "token:"):
        secret_scan.find_spans(piece * (200_000 // len(piece)))
    assert time.time() - start < 60


def test_buckets_with_equal_sizes_keep_their_links(spark):
    words = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    texts = [(2 * i + k, words(i) + (" end" if k else "")) for i in range(300) for k in (0, 1)]
    found = near_copies.near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id - r.doc_id % 2 for r in found)
