"""Library test suite. All people, phone numbers, addresses and corrupted text in the tests are synthetic."""
