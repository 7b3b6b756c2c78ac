"""Similar customer names against a comparison of all pairs."""

from collections import Counter

from stratus.plans import customers


def groups(name):
    padded = f" {name} "
    return {padded[i:i + 3] for i in range(len(padded) - 2)}


def test_all_similar_names_are_found(spark, data_root):
    register = spark.read.parquet(f"{data_root}/sf0.001/customer_register.parquet")
    odd = [(-1, "  Straße "), (-2, "STRASSE"), (-3, "a"), (-4, " A"), (-5, ""), (-6, None), (-7, "  "), (-8, "ab"), (-9, "ABC")]
    register = register.select("customer_id", "customer_name").union(spark.createDataFrame(odd, "customer_id long, customer_name string"))
    trimmed = [(r.customer_name or "").strip().upper() for r in register.collect()]
    names = Counter(name for name in trimmed if name)
    sets = {name: groups(name) for name in names}
    ordered = sorted(names)
    want = {(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]), names[a], names[b]) for i, a in enumerate(ordered)
            for b in ordered[i + 1:] if len(sets[a] & sets[b]) >= 0.6 * len(sets[a] | sets[b]) - 1e-12}
    got = [tuple(r) for r in customers.duplicate_customers(register).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 10
    assert customers.duplicate_customers(register.limit(0)).count() == 0
