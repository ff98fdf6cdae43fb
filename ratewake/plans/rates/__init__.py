"""Join prices to the policy rates of their markets."""
