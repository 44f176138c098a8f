from cropledger.cli import main

main()
