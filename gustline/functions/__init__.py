"""Scalar column functions: wire codec, wind text, wall-clock stamps, URLs."""
from gustline.functions.codec import (
    DEFAULT_THRESHOLD,
    alert_flag,
    alerts_on,
    decode_reading,
    encode_reading,
    key_text,
    wind_text,
)
from gustline.functions.urls import request_url

__all__ = [
    "DEFAULT_THRESHOLD", "alert_flag", "alerts_on", "decode_reading",
    "encode_reading", "key_text", "request_url", "wind_text",
]
