"""Event streams: message encoding and decoding, and the Structured
Streaming consumer that fills the shipment, demand and dead-letter tables."""
