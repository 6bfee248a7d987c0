"""Find personal data: fixed patterns, and a character-level BiLSTM-CRF for the spellings that they miss."""
