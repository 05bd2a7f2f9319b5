"""Identity clusters against a brute-force union-find."""

from __future__ import annotations

from salesmart import jobs
from salesmart.operators import identity


def _union_find(rows):
    parent = {cid: cid for cid, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, email, phone in rows:
        keys = []
        if email is not None and "@" in email.strip():
            keys.append("e:" + email.strip().lower())
        digits = "".join(ch for ch in (phone or "") if ch.isdigit())
        if len(digits) >= 7:
            keys.append("p:" + digits)
        for key in keys:
            if key in owners:
                a, b = find(owners[key]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                owners[key] = cid
    clusters = {cid: find(cid) for cid in parent}
    sizes = {}
    for root in clusters.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {cid: (root, sizes[root]) for cid, root in clusters.items()}


def test_links_chain_transitively(spark):
    # Made-up contact data: 1-2 share an email, 2-3 share a phone, 4 is alone, 5 has unusable keys.
    rows = [(1, "A@x.test ", "111"), (2, "a@x.test", "555-123-4567"), (3, "c@x.test", "(555) 1234567"),
            (4, "d@x.test", "999-999-9999"), (5, "no-at-sign", "12345")]
    df = spark.createDataFrame(rows, "customer_id long, email string, phone string")
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity.customer_identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_clusters_match_union_find_on_the_dimension(spark, small):
    dim = jobs.dim_customer(spark, small)
    rows = [(r["customer_id"], r["email"], r["phone"]) for r in dim.select("customer_id", "email", "phone").collect()]
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity.customer_identity_clusters(dim).collect()}
    assert got == _union_find(rows)
