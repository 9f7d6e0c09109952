"""Raw payload files round-trip into the landed tables."""

from __future__ import annotations

import datetime as dt
import json

from touchline.operators import creatives, loading
from touchline.sources import files


def test_visit_export_tsv(spark, tmp_path):
    header = "\t".join(f.name for f in files.VISIT_LOG.fields[:-2])
    base = {f.name: "" for f in files.VISIT_LOG.fields[:-2]}
    made_up = [dict(base, visit_id="18446744073709551615", visit_time="2025-10-01 10:00:00",
                    page_views="3", bounce="nan", client_id="1"),
               dict(base, visit_id="2", visit_time="\\N", page_views="12a", client_id="2")]
    path = tmp_path / "visits.tsv"
    path.write_text(header + "\n" + "\n".join(
        "\t".join(r[f.name] for f in files.VISIT_LOG.fields[:-2]) for r in made_up) + "\n")
    raw = files.read_visit_export(spark, str(path), dt.date(2025, 10, 2))
    got = {r.visit_id: r for r in loading.load_visits(raw).collect()}
    assert got["18446744073709551615"].visit_ts == dt.datetime(2025, 10, 1, 10)
    assert got["18446744073709551615"].page_views == 3
    assert got["18446744073709551615"].bounce is None
    assert got["2"].visit_ts is None and got["2"].page_views is None


def test_spend_export_tsv(spark, tmp_path):
    path = tmp_path / "spend.tsv"
    path.write_text("day\tcampaign_id\tcampaign_name\tad_group_name\tad_id\timpressions\tclicks"
                    "\tcost\n2025-10-01\t7\tC\tG\t9\t10\t2\t2500000\n"
                    "Total\t--\t\t\t\tn/a\t1e3\t\n")
    raw = files.read_spend_export(spark, str(path), dt.date(2025, 10, 2))
    rows = sorted(loading.load_ad_spend(raw).collect(), key=lambda r: r.ingest_seq)
    assert (rows[0].date, rows[0].clicks, float(rows[0].cost)) == (dt.date(2025, 10, 1), 2, 2.5)
    assert (rows[1].date, rows[1].campaign_id, rows[1].clicks, rows[1].cost_micros) == (
        None, None, 0, 0)


def test_ads_response_json(spark, tmp_path):
    payload = {"result": {"Ads": [
        {"Id": 1, "CampaignId": 7, "AdGroupId": 5, "State": "ON", "Status": "ACCEPTED",
         "Type": "TEXT_AD", "TextAd": {"Title": "T", "Text": "B", "Href": "h",
                                       "DisplayUrlPath": "", "AdImageHash": "img"}},
        {"Id": 2, "CampaignId": 7, "AdGroupId": 5, "State": "OFF", "Status": "ACCEPTED",
         "Type": "DYNAMIC_TEXT_AD", "DynamicTextAd": {"Text": "D"}},
        {"Id": 3, "CampaignId": 7, "AdGroupId": 5, "State": "ON", "Status": "ACCEPTED",
         "Type": "IMAGE_AD"}]}}
    path = tmp_path / "ads.json"
    path.write_text(json.dumps(payload))
    snap = files.read_ads_response(spark, str(path), dt.date(2025, 10, 1))
    flat = {r.ad_id: r for r in creatives.flatten_ads(snap).collect()}
    assert (flat[1].title, flat[1].body, flat[1].display_url_path, flat[1].image_hash) == (
        "T", "B", None, "img")
    assert (flat[2].title, flat[2].body) == (None, "D")
    assert flat[3].body is None


def test_images_and_params_json(spark, tmp_path):
    img = tmp_path / "img.json"
    img.write_text(json.dumps({"result": {"AdImages": [
        {"AdImageHash": "h1", "Name": "a.png", "Type": "WIDE"}, {"Name": "broken"}]}}))
    got = creatives.latest_images(files.read_images_response(spark, str(img),
                                                             dt.date(2025, 10, 1))).collect()
    assert [(r.image_hash, r.name) for r in got] == [("h1", "a.png")]
    params = tmp_path / "params.json"
    params.write_text(json.dumps({"data": [
        {"dimensions": [{"name": "c1"}, {"name": "UserID"}, {"name": "acc1"}]},
        {"dimensions": [{"name": "c1"}, {"name": "theme"}, {"name": "dark"}]}]}))
    rows = files.read_visitor_param_report(spark, str(params), dt.date(2025, 10, 1)).collect()
    assert [(r.client_id, r.param_key, r.param_value) for r in rows] == [
        ("c1", "UserID", "acc1"), ("c1", "theme", "dark")]
