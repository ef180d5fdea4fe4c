"""End-user jobs: fused products, legacy products, raw extracts, catalogue, inventory and analyses."""
