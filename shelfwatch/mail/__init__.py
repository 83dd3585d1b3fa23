"""The vendor workbook mailbox, modelled as tables of messages and attachment payloads."""
