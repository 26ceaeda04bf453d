"""Code lists extracted from small made-up HTML pages."""

from cinestar.sources.codes import language_codes, region_codes

# Made-up pages for the test.
LANG_PAGE = """<html><table class="infobox"><tr><td>Intro</td><td>xx</td></tr></table>
<table class="wikitable sortable"><tr><th>Name</th><th>Code</th></tr>
<tr><td><a href="/en">English</a>[1]</td><td>en[2]</td></tr>
<tr><td>Eng&#108;ish Old</td><td>eng</td></tr>
<tr><td>Second &amp; English</td><td>en</td></tr>
<tr><td></td><td>zz</td></tr>
<tr><td>French</td><td>fr</td></tr></table>
<table class="wikitable"><tr><td>Other</td><td>yy</td></tr></table></html>"""

REGION_PAGE = """<html><ul><li><a href="/">Home</a></li><li>gb United Kingdom</li>
<li><code>gb</code> United Kingdom Again</li><li>de Germany</li><li>xy Ab</li></ul>
<table class="wikitable"><tr><th>Code</th><th>Name</th></tr><tr><td>suhh</td><td>Soviet Union</td></tr>
<tr><td>gb</td><td>Not Former</td></tr></table></html>"""


def _pages(spark):
    return spark.createDataFrame([(1, "https://x/lang", LANG_PAGE), (2, "https://x/reg", REGION_PAGE)],
                                 "page_id bigint, url string, html string")


def test_language_codes(spark):
    got = {r.LanguageCode: r.LanguageDescription for r in language_codes(_pages(spark), "https://x/lang").collect()}
    assert got == {"en": "English", "fr": "French"}


def test_region_codes(spark):
    got = {r.RegionCode: (r.RegionDescription, r.IsHistorical)
           for r in region_codes(_pages(spark), "https://x/reg").collect()}
    assert got == {"gb": ("United Kingdom", "0"), "de": ("Germany", "0"), "suhh": ("Soviet Union", "1")}
