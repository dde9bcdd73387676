"""Trip-log copies and checks, bulk-response reports, live-index reports and exports."""

import json
from datetime import timedelta
from decimal import Decimal

import brute
import duckdb
import pandas as pd
from conftest import lines_frame

from recordfold.operators.documents import compare_documents, copied_documents, documents_in
from recordfold.plans import bulk as PB
from recordfold.plans import live as PL
from recordfold.plans import trips as PT
from recordfold.sinks.bulk import bulk_actions, bulk_load
from test_reports import assert_same, frame


def canonical(text):
    """Exact canonical form: sorted keys, numbers by decimal value, strings exact."""

    def norm(v):
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, Decimal):
            return str(v.normalize()) if v != 0 else "0"
        return v

    return json.dumps(norm(json.loads(text, parse_float=Decimal, parse_int=Decimal)), sort_keys=True, ensure_ascii=False)


def test_copy_keeps_text_exactly(spark):
    # Made-up trip logs: nested values, nulls, non-ASCII text, a long decimal and a repeated line.
    src = '{"trip_no":7,"memo":"\\u7d4c\\u8def \\"quoted\\"","stops":["東棟"],"ledger_total":1234567890123456789.10,"end":{"odo_km":10.50},"x":null}'
    line = '{"_index":"leaf","_type":"_doc","_id":"a1","_score":1,"_source":' + src + "}"
    rows = [("leaf_log.json", 1, line), ("leaf_log.json", 2, line), ("leaf_log.json", 3, '{"_id":"x"}'), ("leaf_log.json", 4, "{bad")]
    got = copied_documents(lines_frame(spark, rows)).collect()
    assert [(r.line_no, r.index_name, r.source) for r in got] == [(1, "leaf_log", src), (2, "leaf_log", src)]


def test_document_equality_rules(spark):
    left = spark.createDataFrame(
        [("i", '{"a":1,"b":2}'), ("i", '{"a":1}'), ("i", '{"a":[1,2]}')], "index_name string, source string"
    )
    right = spark.createDataFrame(
        [("i", '{"b":2,"a":1.0}'), ("i", '{"a":1,"b":null}'), ("i", '{"a":[2,1]}')], "index_name string, source string"
    )
    got = {(r.document, r.n_source, r.n_target, r.status) for r in compare_documents(left, right).collect()}
    assert got == {
        ('{"a":1,"b":2}', 1, 1, "equal"),
        ('{"a":1}', 1, 0, "missing"),
        ('{"a":1,"b":null}', 0, 1, "extra"),
        ('{"a":[1,2]}', 1, 0, "missing"),
        ('{"a":[2,1]}', 0, 1, "extra"),
    }


def test_trip_checks_match_oracle(spark, small):
    lines = duckdb.sql(f"select file_name, line_no, line from '{small}/leaf_hits.parquet'").fetchall()
    target = duckdb.sql(f"select doc_id, index_name, source from '{small}/leaf_target.parquet'").fetchall()
    copies = {(r.file_name, r.line_no): r.source for r in PT.copy_trip_logs(spark, small).collect()}
    exp_copies = {}
    for f, n, line in lines:
        obj = brute.strict_object(line)
        if obj is not None and isinstance(obj.get("_source"), dict):
            exp_copies[(f, n)] = line[line.index('"_source":') + len('"_source":') : -1]
    assert copies == exp_copies
    classes = {}
    for (f, _), text in exp_copies.items():
        c = classes.setdefault((f[:-5], canonical(text)), [0, 0, []])
        c[0] += 1
        c[2].append(text)
    for _, idx, text in target:
        c = classes.setdefault((idx, canonical(text)), [0, 0, []])
        c[1] += 1
        c[2].append(text)
    exp = pd.DataFrame(
        [
            dict(index_name=i, document=min(t), n_source=s, n_target=n,
                 status="equal" if s == n else ("missing" if n < s else "extra"))
            for (i, _), (s, n, t) in classes.items()
        ]
    )
    assert_same(frame(PT.compare_trip_copy(spark, small)), exp, ["index_name", "document"])
    strays = {r.doc_id for r in PT.trip_target_strays(spark, small).collect()}
    assert strays == {d for d, i, t in target if classes[(i, canonical(t))][0] == 0}
    recopy = {(r.index_name, r.source): r.copies for r in PT.trip_recopy(spark, small).collect()}
    exp_recopy = {}
    for (i, _), (s, n, texts) in classes.items():
        if n < s:
            src_texts = [t for (f, _), t in exp_copies.items() if f[:-5] == i and canonical(t) == canonical(texts[0])]
            exp_recopy[(i, min(src_texts))] = s - n
    assert recopy == exp_recopy


def test_duplicate_lines(spark, small):
    rows = duckdb.sql(f"select file_name, line_no, line from '{small}/co2_hits.parquet'").df()
    rows = rows[~rows.line.str.fullmatch(r"\s*")]
    g = rows.sort_values(["file_name", "line_no"]).groupby("line")
    exp = pd.DataFrame(
        [
            dict(line=k, copies=len(x), files=x.file_name.nunique(), first_file_name=x.file_name.iloc[0], first_line_no=x.line_no.iloc[0])
            for k, x in g
            if len(x) >= 2
        ]
    )
    assert_same(frame(PT.co2_duplicate_lines(spark, small)), exp, ["line"])


def responses(folder):
    df = duckdb.sql(f"select * from '{folder}/bulk_responses.parquet'").df().drop_duplicates(["action_no", "attempt"])
    return df.astype(object).where(df.notna(), None)


def test_bulk_reports(spark, odd):
    r = responses(odd)
    last = r.sort_values("attempt").groupby("action_no").tail(1)
    ok = last.status.between(200, 299)
    exp = pd.DataFrame(dict(action_no=last.action_no, attempts=last.attempt, index_name=last.index_name,
                            status=last.status, doc_id=last.doc_id, succeeded=ok, retried=last.attempt > 1))
    assert_same(frame(PB.bulk_action_outcomes(spark, odd)), exp, ["action_no"])
    fails = last[~ok][["action_no", "attempt", "index_name", "status", "error_type", "error_reason"]].rename(columns={"attempt": "attempts"})
    assert_same(frame(PB.bulk_failures(spark, odd)), fails, ["action_no"])
    summary = r.groupby(["index_name", "attempt", "status"]).size().reset_index(name="n_responses")
    assert_same(frame(PB.bulk_status_summary(spark, odd)), summary, ["index_name", "attempt", "status"])
    r2 = r.copy()
    r2["minute"] = pd.to_datetime(r2.responded_at).dt.floor("min")
    tp = r2.groupby("minute").agg(
        n_responses=("status", "size"),
        n_created=("status", lambda s: int(s.between(200, 299).sum())),
        n_throttled=("status", lambda s: int(s.isin([429, 503]).sum())),
    ).reset_index()
    assert_same(frame(PB.bulk_throughput_per_minute(spark, odd)), tp, ["minute"])
    failed = r[~r.status.between(200, 299)].copy()
    failed["et"] = failed.error_type.fillna("\0null")
    final_fail = last[~ok].copy()
    final_fail["et"] = final_fail.error_type.fillna("\0null")
    er = pd.DataFrame(
        [dict(error_type=None if k == "\0null" else k, n_responses=len(x), n_actions=x.action_no.nunique(),
              n_final=int((final_fail.et == k).sum())) for k, x in failed.groupby("et")]
    )
    got = frame(PB.bulk_error_reasons(spark, odd))
    got["error_type"] = got.error_type.fillna("\0null")
    er["error_type"] = er.error_type.fillna("\0null")
    assert_same(got, er, ["error_type"])
    pairs = r[r.doc_id.notna()][["doc_id", "action_no"]].drop_duplicates()
    dup = pairs.groupby("doc_id").action_no.apply(sorted)
    exp_dup = {k: v for k, v in dup.items() if len(v) >= 2}
    assert {x.doc_id: list(x.action_nos) for x in PB.bulk_duplicate_ids(spark, odd).collect()} == exp_dup


def _live_utc(text):
    p = brute.parse_time(text)
    return None if p is None else p[0] - timedelta(seconds=p[1] or 0)


def test_live_reports(spark, odd):
    live = duckdb.sql(f"select * from '{odd}/co2_live.parquet'").df()
    live = live.astype(object).where(live.notna(), None)
    live["utc"] = [_live_utc(u) for u in live.utctime]
    v = live[live.utc.notna()].copy()
    v["hour_start"] = pd.to_datetime(v.utc).dt.floor("h")
    rows = []
    for (n, h), g in v.groupby(["number", "hour_start"], dropna=False):
        def mean(c):
            x = g[c].dropna().astype(float)
            return x.mean() if len(x) else None
        ppm = g.PPM.dropna()
        rows.append(dict(number=n, hour_start=h, n_docs=len(g), temp_mean=mean("TEMP"), rh_mean=mean("RH"),
                         ppm_mean=mean("PPM"), ppm_max=ppm.max() if len(ppm) else None))
    got = frame(PL.live_hourly_stats(spark, odd))
    assert_same(got, pd.DataFrame(rows), ["number", "hour_start"])
    stream = frame(__import__("recordfold.plans.streams", fromlist=["x"]).stream_live_hourly_stats(spark, odd))
    assert_same(stream, pd.DataFrame(rows), ["number", "hour_start"])
    dups = v.groupby(["number", "utc"]).doc_id.apply(sorted)
    exp = {k: d for k, d in dups.items() if len(d) >= 2}
    got = {(r.number, r.utc): list(r.doc_ids) for r in PL.live_duplicate_readings(spark, odd).collect()}
    assert got == exp
    exported = {r.doc_id: json.loads(r.line) for r in PL.export_dump(spark, odd).collect()}
    assert len(exported) == len(live)
    for rec in live.head(300).to_dict("records"):
        doc = exported[rec["doc_id"]]
        assert doc["_index"] == rec["index_name"] and doc["_id"] == rec["doc_id"]
        want = {k: rec[k] for k in ("number", "JPtime", "utctime", "TEMP", "RH", "PPM", "ip", "index_name") if rec[k] is not None}
        assert doc["_source"] == want


def test_bulk_load_records_failures(spark, tiny):
    from recordfold.plans.migration import migrated

    calls = []

    def flaky(rows):
        calls.append(len(rows))
        if len(calls) == 2:
            raise RuntimeError("target unavailable")
        return [{"status": 201, "doc_id": f"d{i}"} for i, _ in enumerate(rows)]

    actions = bulk_actions(migrated(spark, tiny).coalesce(1))
    statuses = bulk_load(actions, flaky).collect()
    n = migrated(spark, tiny).count()
    assert len(statuses) == n
    sizes = {}
    for s in statuses:
        sizes[s.chunk_no] = sizes.get(s.chunk_no, 0) + 1
    assert max(sizes.values()) == 100 and len(sizes) == -(-n // 100)
    failed = [s for s in statuses if not s.ok]
    assert {s.chunk_no for s in failed} == {1}
    assert all("target unavailable" in s.error for s in failed)
    assert all(s.status == 201 for s in statuses if s.chunk_no != 1)


def test_documents_are_counted_as_they_are_copied(spark):
    sources = [
        '{"_source":{"a":1.50,"b":{"c":[1,"x"]}}}', '{"_source":{}}', '{"_source":"{}"}', '{"_source":[{}]}', '{"_source":null}',
        '{"a":{"_source":{}}}', '{"_source":{"a":1}}{"_source":{}}', '{"_source":{"a":', '[{"_source":{}}]', "", " ", None,
        '{"_source":{"a":null,"a":2}}', '{"_source":{"a":1}} ', '{"_source":{"a":tru}}', "{'_source':{}}",
    ]
    lines = spark.createDataFrame([("i.json", n, s) for n, s in enumerate(sources)], "file_name string, line_no long, line string")
    assert documents_in(lines).count() == copied_documents(lines).count() == 4
