"""DataFrame-to-DataFrame operators of the shipment-risk domain."""
