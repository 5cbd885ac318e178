"""A record-at-a-time model of the fusion rules, used as the test oracle.

It walks the decoded records in record order with explicit hold slots and a
gate flag, exactly as the rules are stated, so the window-based Spark plans
can be checked against it on small inputs.
"""

from __future__ import annotations

import math
import re

STATUS_RE = re.compile(r"^[+-]?[0-9]+$")
VALUE_RE = re.compile(
    r"^[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)$")

GROUP = {"statusA": ("AB", 0), "statusB": ("AB", 1), "valueC": ("CD", 0), "valueD": ("CD", 1)}


def parse_status(t):
    if t is None or not STATUS_RE.match(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def parse_value(t):
    if t is None:
        return None
    s = t.strip("".join(chr(i) for i in range(0x21)))
    if not VALUE_RE.match(s):
        return None
    body = s[:-1] if s[-1] in "fFdD" and not s.endswith(("NaN", "Infinity")) else s
    if "x" in body or "X" in body:
        return float.fromhex(body)
    return float(body)


def rule(a, b, c, d):
    if a == 1 and b == 1:
        return "sum", c + d
    if a == 0 and b == 0:
        if d != 0.0:
            return "ratio", (c / d if d != 0 else c) if not math.isnan(d) else float("nan")
        return "fallback", c
    return "none", 0.0


def order_key(r):
    return (r["ts"], r["topic"], r["partition"], r["offset"])


def run(records, mode="keyed", initial=None):
    """Return quads (with gate flag) in record order.

    ``records``: dicts with key, ts, topic, partition, offset, payload (decoded,
    distinct, non-null payload). ``initial``: optional {key: state dict}.
    """
    recs = sorted(records, key=order_key)
    holds = {}
    gates = {}
    shared_gate = [False]
    out_pairs = []
    out_quads = []
    fates = {}
    initial = initial or {}
    for k, st in initial.items():
        h = holds.setdefault(k, {"AB": None, "CD": None, "Q": None})
        if (st.get("held_a") is None) != (st.get("held_b") is None):
            side = 0 if st.get("held_a") is not None else 1
            h["AB"] = (side, {"text": st.get("held_a") if side == 0 else st.get("held_b"),
                              "ts": None, "pos": None})
        if (st.get("held_c") is None) != (st.get("held_d") is None):
            side = 0 if st.get("held_c") is not None else 1
            h["CD"] = (side, {"text": st.get("held_c") if side == 0 else st.get("held_d"),
                              "ts": None, "pos": None})
        if (st.get("held_ab") is None) != (st.get("held_cd") is None):
            if st.get("held_ab") is not None:
                h["Q"] = (0, {"x": st["held_ab"][0], "y": st["held_ab"][1], "min_ts": None})
            else:
                h["Q"] = (1, {"x": st["held_cd"][0], "y": st["held_cd"][1], "min_ts": None})
        gates[k] = bool(st.get("gate_open"))
    for r in recs:
        k = None if mode == "global" else r["key"]
        h = holds.setdefault(k, {"AB": None, "CD": None, "Q": None})
        pos = (r["topic"], r["partition"], r["offset"])
        if r["topic"] == "eventE":
            if r["payload"] in ("start", "close"):
                flag = r["payload"] == "start"
                if mode == "broadcast":
                    shared_gate[0] = flag
                else:
                    gates[k] = flag
            continue
        if r["topic"] not in GROUP:
            continue
        grp, side = GROUP[r["topic"]]
        item = {"text": r["payload"], "ts": r["ts"], "pos": pos}
        held = h[grp]
        if held is not None and held[0] != side:
            left, right = (held[1], item) if side == 1 else (item, held[1])
            h[grp] = None
            fates[pos] = "paired"
            if held[1]["pos"] is not None:
                fates[held[1]["pos"]] = "paired"
            pair = {"key": r["key"], "pos": pos, "ts": r["ts"], "grp": grp,
                    "left": left, "right": right}
            out_pairs.append(pair)
            qside = 0 if grp == "AB" else 1
            ts_vals = [t for t in (left["ts"], right["ts"]) if t is not None]
            qitem = {"x": left["text"], "y": right["text"],
                     "min_ts": min(ts_vals) if ts_vals else None}
            qheld = h["Q"]
            if qheld is not None and qheld[0] != qside:
                ql, qr = (qheld[1], qitem) if qside == 1 else (qitem, qheld[1])
                h["Q"] = None
                g = shared_gate[0] if mode == "broadcast" else gates.get(k, False)
                tss = [t for t in (ql["min_ts"], qr["min_ts"]) if t is not None]
                out_quads.append({
                    "key": r["key"] if mode != "global" else None, "ts": r["ts"],
                    "topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                    "statusA": ql["x"], "statusB": ql["y"], "valueC": qr["x"], "valueD": qr["y"],
                    "gate": g, "oldest_input_ts": min(tss) if tss else None})
            else:
                h["Q"] = (qside, qitem)
        else:
            if held is not None and held[1]["pos"] is not None:
                fates[held[1]["pos"]] = "replaced"
            h[grp] = (side, item)
    for k, h in holds.items():
        for grp in ("AB", "CD"):
            if h[grp] is not None and h[grp][1]["pos"] is not None:
                fates[h[grp][1]["pos"]] = "held"
    return {"pairs": out_pairs, "quads": out_quads, "holds": holds, "gates": gates,
            "fates": fates}


def results(quads):
    out = []
    for q in quads:
        if not q["gate"]:
            continue
        a, b = parse_status(q["statusA"]), parse_status(q["statusB"])
        c, d = parse_value(q["valueC"]), parse_value(q["valueD"])
        if None in (a, b, c, d):
            continue
        _, res = rule(a, b, c, d)
        if res != 0.0:
            out.append({**q, "statusA": a, "statusB": b, "valueC": c, "valueD": d,
                        "result": res})
    return out
