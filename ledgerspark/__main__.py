from ledgerspark.cli import main

main()
