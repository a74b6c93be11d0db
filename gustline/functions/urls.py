"""Request URLs for the weather service."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path and query parameter of the current-conditions endpoint.
CURRENT_PATH = "/current.json?q="


def request_url(base_url: str, city: Column) -> Column:
    """``<base_url>/current.json?q=<city>`` with the city form-encoded.

    The city is used as stored. Its UTF-8 bytes are encoded the way HTML forms
    are: letters, digits and ``. - * _`` kept, a space as ``+``, every other
    byte as upper-case ``%XX``. A null city gives a null URL.
    """
    return F.concat(F.lit(base_url.rstrip("/") + CURRENT_PATH), F.url_encode(city))
