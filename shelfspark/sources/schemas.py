"""Explicit schemas for landed responses and stored tables.

Bodies are never schema-inferred. Scalar fields that retailers send either as
JSON strings or as JSON numbers are read as strings: Spark's JSON reader turns a
number into its text for a string field, and casting happens later with
`try_cast`, so one odd value cannot null a whole page.
"""

from __future__ import annotations

PRICE_FIELDS = (
    "price double, sysPrice double, discountPercent double, "
    "startTime string, dueTime string, poDate string"
)

BHX_PRODUCT = (
    "id string, name string, url string, avatar string, promotionText string, "
    "unit string, netUnitValue string, "
    f"productPrices array<struct<{PRICE_FIELDS}>>, "
    f"lstCampaingInfo array<struct<productPrice: struct<{PRICE_FIELDS}>>>"
)

WM_ITEM = (
    "id string, sku string, name string, brandName string, price string, "
    "salePrice string, uom string, quantityPerUnit string, mediaUrl string, "
    "promotionText string"
)

WM_NODE = "name string, code string, seoName string"

WM_BRANCH_STORE = (
    "storeCode string, storeName string, officeAddress string, "
    "provinceCode string, activeStatus string"
)

# One body schema per payload kind.
BODY_SCHEMAS = {
    "bhx_products": f"data struct<total string, products array<struct<{BHX_PRODUCT}>>>",
    "bhx_menus": (
        "code string, data struct<totalPromotions string, menus array<struct<"
        "name string, childrens array<struct<name string, url string>>>>>"
    ),
    "bhx_stores": (
        "data struct<total string, stores array<struct<storeId string, "
        "wardId string, districtId string, storeLocation string>>>"
    ),
    "bhx_provinces": "data struct<provinces array<struct<id string, name string>>>",
    "wm_items": f"code string, data struct<items array<struct<{WM_ITEM}>>>",
    "wm_categories": (
        f"code string, message string, data array<struct<parent struct<{WM_NODE}>, "
        f"lstChild array<struct<parent struct<{WM_NODE}>>>>>"
    ),
    "wm_branches": (
        "data array<struct<wardStores array<struct<stores array<struct<"
        f"{WM_BRANCH_STORE}>>>>>>"
    ),
}

# A WM item page may also be landed as the bare item array.
WM_ITEMS_BARE = f"array<struct<{WM_ITEM}>>"

# JSON path of the list each kind carries.
LIST_PATHS = {
    "bhx_products": "$.data.products",
    "bhx_stores": "$.data.stores",
    "bhx_provinces": "$.data.provinces",
    "bhx_menus": "$.data.menus",
    "wm_categories": "$.data",
    "wm_branches": "$.data",
    "wm_items": "$.data.items",
}

PAYLOADS = (
    "run_id string, chain string, kind string, store_id string, province_id bigint, "
    "district_id bigint, ward_id bigint, link string, page int, http_status int, "
    "fetched_at timestamp, body string"
)

CATALOG_FIELDS = [
    "sku", "store_id", "chain", "category", "name", "name_en", "token_ngrams",
    "unit", "net_unit_value", "price", "sys_price", "discount_percent",
    "date_begin", "date_end", "url", "image", "promotion", "crawled_at",
]

CATALOG_KEY = ["chain", "category", "store_id", "sku"]

STORE_FIELDS = [
    "store_id", "chain", "store_name", "name", "provinceId", "wardId",
    "districtId", "imageUrl", "totalScore", "reviewsCount", "phone", "url",
]

#: Documents of the JSON dumps of the store master and of map listings.
STORE_DOCUMENT = (
    "_id struct<`$oid`: string>, store_id string, chain string, store_name string, name string, provinceId bigint, wardId bigint, "
    "districtId bigint, imageUrl string, totalScore double, reviewsCount bigint, phone string, url string"
)
PLACE_DOCUMENT = (
    "title string, city string, categoryName string, countryCode string, website string, imageUrl string, totalScore double, "
    "reviewsCount bigint, phone string, url string"
)

RATING_FIELDS = ["imageUrl", "totalScore", "reviewsCount", "phone", "url"]

REQUEST_BODY = (
    "action string, chain string, storeId string, provinceId string, "
    "wardId string, districtId string, concurrency string, task_id string, "
    "correlationId string"
)
