"""End-to-end job tests that compare output with reference SQL or brute-force results."""
