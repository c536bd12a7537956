"""Names of the string columns of a scraped listing."""

ID = "id"
CREATED = "createdat"
OFFER = "data_offertype"
TYPE = "data_type"
PRICE = "data_pricetotal"
AREA = "data_livingarea"
CITY = "data_city"
DISTRICT = "data_district"
LAT = "data_gpscoord_lat"
LON = "data_gpscoord_lon"
URL = "url"
IMAGES = "data_images"
DESCRIPTION = "data_description"

# Columns present in every scrape, in a full scrape, and in the cleaned tables, respectively.
SCRAPE_COLUMNS = (ID, CREATED, OFFER, TYPE, PRICE, AREA, CITY, DISTRICT, LAT, LON)
FULL_SCRAPE_COLUMNS = (*SCRAPE_COLUMNS, URL, IMAGES, DESCRIPTION)
CORE_COLUMNS = (ID, OFFER, TYPE, PRICE, AREA, CITY, DISTRICT)


def quoted(name: str) -> str:
    """Backtick-quote a column name from the input data so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_comparable(data_type: str) -> bool:
    """Return whether Spark can sort and hash values of this data type."""
    return "map<" not in data_type and "variant" not in data_type
