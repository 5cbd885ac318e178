"""Badly formatted readings: repaired afterwards, or before the job, the results are the same."""

from records import frame, trace_records
from sigfuse.plans.fusion import SignalFusion
from sigfuse.plans.repair import recovered_results

# Made-up payloads, each with what it should become.
BAD = {b"1.0": b"1", b" 1\n": b"1", b"+1.00 ": b"+1", b"12,5": b"12.5", b"\x00-3,25\t": b"-3.25", b"1,2,3": b"1,2,3",
       b"true": b"true", b"": b"", b"1.5": b"1.5", b"x": b"x", b",5": b",5"}


def test_recovered_results_complete_those_of_the_job(spark):
    rows = trace_records("E=start")
    for n, bad in enumerate(BAD):
        for k in range(4):
            quad = trace_records("A=1 B=1 C=6 D=3", first_offset=1 + 16 * n + 4 * k)
            quad[k] = (quad[k][0], bad, *quad[k][2:])
            rows += [(*r[:5], rows[0][5].replace(second=1 + n, microsecond=1000 * (4 * k + i)), 0)
                     for i, r in enumerate(quad)]
    job = SignalFusion(spark, frame(spark, rows))
    found, still_bad = recovered_results(job.quarantine)
    before = SignalFusion(spark, frame(spark, [(r[0], BAD.get(r[1], r[1]), *r[2:]) for r in rows]))
    key = lambda df: sorted((r.offset, r.result) for r in df.collect())
    assert key(found.unionByName(job.results)) == key(before.results) and found.count() >= 6
    kept = {(r.offset, r.statusA, r.statusB, r.valueC, r.valueD) for r in job.quarantine.collect()}
    stay = {(r.offset, r.statusA, r.statusB, r.valueC, r.valueD) for r in still_bad.collect()}
    assert stay < kept and {o for o, *_ in stay} == {r.offset for r in before.quarantine.collect()}
