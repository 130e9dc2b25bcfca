"""The event model, shared by batch and streaming jobs: envelopes, rules, messages and facts."""
