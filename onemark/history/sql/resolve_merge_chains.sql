SELECT * FROM forwarding
